"""A starter tagger for corpora that have no PII annotations yet.

It is trained on synthetic examples in which every name, address and secret is randomly generated.
Names and filler words are sampled from the same syllables, so the model can identify a name only
from cue words, token shape and repetition.
"""

from __future__ import annotations

import random
import re
import string
from functools import cache, partial

from lotwatch.llm.entities import EntityTagger, Span

# Phrases that introduce PII, in English, German, French and Spanish.
NAME_TEMPLATES = (
    "Mr {name}|Mr. {name}|Mrs {name}|Mrs. {name}|Ms {name}|Ms. {name}|Dr {name}|Dr. {name}|"
    "Prof. {name}|Dear {name},|my name is {name}|signed by {name}|Name: {name}|Regards, {name}|"
    "Herr {name}|Frau {name}|Monsieur {name}|Madame {name}|Señor {name}|Señora {name}"
).split("|")
SECRET_TEMPLATES = (
    'password={secret}|password: {secret}|password = "{secret}"|passwd={secret}|token={secret}|'
    'token = "{secret}"|api_key={secret}|api_key: "{secret}"|secret: {secret}|Bearer {secret}'
).split("|")
STREET_WORDS = "Street Road Avenue Lane Drive Boulevard".split()
# Hard negatives: phrases that resemble the templates above but contain no PII.
NEGATIVE_TEMPLATES = (
    "version {number}|page {number} {Word}|{number} {Word} {Word}|commit {hash}|the {Word} {Word}|"
    "the password is {word}|a token of {word}|{number}: {number}|by {Word}|is {Word}|"
    "{Word} {Word} {Word} {Word}|{WORD} {WORD}!|{WORD}{WORD}{WORD}|{Word}{word}{word}|"
    "{word}{word}{word}|{word}: {word}|{word}{number}|{number}.{number}.{number}|{number}"
).split("|")
COMMON_WORDS = "the of to a is by".split()

_PLACEHOLDER = re.compile(r"\{(\w+)\}")


@cache
def starter_tagger() -> EntityTagger:
    """Return a tagger trained on ``generate_synthetic_examples``.

    Training is deterministic and takes a few seconds.
    """
    return EntityTagger.fit_examples(generate_synthetic_examples(600, seed=0))


def generate_synthetic_examples(count: int, seed: int) -> list[tuple[str, list[Span]]]:
    """Generate short texts with their PII spans.

    Each name and secret appears once with a cue and may appear again without one.
    """
    draw = random.Random(seed)
    return [
        _generate_example(draw) if i % 4 else _generate_negative_example(draw)
        for i in range(count)
    ]


def _generate_example(draw: random.Random) -> tuple[str, list[Span]]:
    make_word = partial(_generate_word, draw)

    def make_code(alphabet: str, *lengths: int) -> str:
        return "".join(
            draw.choices(alphabet, k=draw.choice(lengths) - 1)
        ) + draw.choice("234567")

    surname = make_word().title()
    topic = draw.choice([make_word(), make_word(), "the"]).title()
    alphabets = "0123456789abcdef", string.ascii_letters + string.digits
    secret = make_code(draw.choice(alphabets), 10, 18, 32, 40)
    filler_generators = {
        "word": make_word,
        "Word": lambda: make_word().title(),
        "WORD": lambda: make_word().upper(),
        "number": lambda: str(draw.randint(1, 9999)),
        "hash": lambda: make_code(alphabets[0], 8, 40),
        "topic": lambda: draw.choice([topic] * 4 + [topic.upper()]),
    }
    pii_generators = {
        "name": (
            "name",
            lambda: draw.choice(["", f"{make_word().title()} "]) + surname,
        ),
        "surname": ("name", lambda: draw.choice([surname] * 4 + [surname.upper()])),
        "address": (
            "address",
            lambda: f"{draw.randint(1, 999)} {make_word().title()} {street}",
        ),
        "secret": ("secret", lambda: secret),
        "key": ("secret", lambda: make_code(string.ascii_uppercase + "234567", 20)),
    }
    street = draw.choice(STREET_WORDS)
    phrases = draw.sample(NEGATIVE_TEMPLATES, 3) + ["{topic}"] * draw.choice(
        [1, 2, 3, 5, 8]
    )
    if draw.random() < 0.8:
        phrases += [draw.choice(NAME_TEMPLATES)] + ["{surname}"] * draw.randint(0, 4)
    if draw.random() < 0.4:
        phrases += [draw.choice(SECRET_TEMPLATES)] + ["{secret}"] * draw.randint(0, 1)
    phrases += draw.choice([[], [], ["{address}"], ["{key}"]])
    draw.shuffle(phrases)

    text, spans = "", []
    for phrase in phrases:
        separators = draw.choices(
            [" ", ", ", ". {Word} ", ".\n{Word} "], [5, 1, 1, 1], k=3
        )
        filler = "".join(
            sep + draw.choice(["{word}", draw.choice(COMMON_WORDS)])
            for sep in separators
        )
        parts = _PLACEHOLDER.split(
            phrase + filler + draw.choice([" ", " ", ". ", ".\n", ", "])
        )
        for literal, placeholder in zip(parts[::2], [*parts[1::2], None]):
            text += literal
            if placeholder in pii_generators:
                kind = pii_generators[placeholder][0]
                value = pii_generators[placeholder][1]()
                spans.append(Span(kind, len(text), len(text) + len(value)))
                text += value
            elif placeholder:
                text += filler_generators[placeholder]()
    return text, spans


def _generate_negative_example(draw: random.Random) -> tuple[str, list[Span]]:
    """Generate a repetitive, heavily capitalised text from a small vocabulary, with no PII."""
    words = [
        *draw.sample(COMMON_WORDS, 2),
        *(_generate_word(draw) for _ in range(draw.choice([1, 4, 30]))),
    ]
    case_funcs = draw.choice([[str.upper], [str.title], [str.title, str.lower]])
    separators = draw.sample([" ", " ", ", ", ". ", "! ", ".\n", ": ", ' "'], 3)
    parts = (
        draw.choice(case_funcs)(draw.choice(words)) + draw.choice(separators)
        for _ in range(80)
    )
    return "".join(parts), []


def _generate_word(draw: random.Random) -> str:
    syllables = range(draw.randint(2, 4))
    return "".join(
        draw.choice("bdfgklmnprstvz") + draw.choice("aeiouaeié") for _ in syllables
    )
