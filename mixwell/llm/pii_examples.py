"""Generate labelled training data by injecting synthetic PII into text from an unlabelled corpus.

Each value appears once with an identifying cue or pattern, and is often repeated without context
or in another format. Non-PII values of the same shapes are injected as hard negatives. Mentions
without context can only be classified through linked mentions, which the skip edges must learn.
"""

import random
import re
import string
from collections.abc import Sequence

from mixwell.llm.pii_patterns import CUES, KEY_PREFIXES, Span, is_card

# Non-secret config keys, and templates for key-value assignments.
_PLAIN_KEYS = [
    "commit",
    "sha1",
    "checksum",
    "id",
    "version",
    "color",
    "page",
    "mode",
    "build",
]
_ASSIGNMENT_TEMPLATES = [
    "{}=«{}»",
    "{} = «{}»",
    '{} = "«{}»"',
    "{}: «{}»",
    "{}='«{}»'",
    '"{}": "«{}»"',
]

_ALPHABETS = [string.hexdigits[:16], string.ascii_letters + string.digits]

# Number templates, where # is a digit placeholder.
_LOCAL_PHONE_FORMATS = [
    "###-###-####",
    "### ### ####",
    "###.###.####",
    "##########",
    "###-####",
]
_NON_PII_NUMBER_FORMATS = [
    *(
        "#",
        "##",
        "###",
        "####",
        "#####",
        "19##",
        "20##",
        "May 19##",
        "in 20##",
        "20##-##-##",
    ),
    *("##:##", "#.#", "#.#.##", "$#,###.##"),
    *("(####)", "###-####", "#" * 10, "#" * 16, "A#", "v#", "version #.#", "CC-## #.#"),
]

_SPAN_ANNOTATION = re.compile("«(?:([a-z]+)¦)?([^»]*)»")
_CUE_WORDS = {cue.split()[0].lower().rstrip(".:") for cue in CUES["name"]}
_FALLBACK_PROSE = (
    "The notes are short. We read them, and then we left. It was late in the day."
)


def generate_synthetic_examples(
    corpus_texts: Sequence[str], n_examples: int, seed: int = 1
) -> list[tuple[str, list[Span]]]:
    """Generate ``n_examples`` short texts from ``corpus_texts``, with their injected PII spans."""
    rng = random.Random(seed)
    words = _extract_non_pii_words(corpus_texts) or _FALLBACK_PROSE.split()
    generators = [
        _generate_name_mentions,
        _generate_name_mentions,
        _generate_secret_mentions,
        _generate_secret_mentions,
        _generate_phone_mentions,
        _generate_card_mentions,
        _generate_ip_mentions,
        _generate_adjacent_numbers,
    ]
    generators += [_generate_repeated_negatives, *[_generate_hard_negatives] * 7]

    def sample_context(length: int) -> list[str]:
        start = rng.randrange(len(words))
        return [words[(start + i) % len(words)] for i in range(length)]

    examples = []
    for _ in range(n_examples):
        mentions = [
            text
            for generate in rng.sample(generators, rng.randint(1, 2))
            for text in generate(rng)
        ]
        parts = sample_context(rng.choice([0, 3, 20]))
        for mention in rng.sample(mentions, len(mentions)):
            suffix, (word, *rest) = rng.choice(["", "", "", ",", "."]), sample_context(
                rng.randint(1, 12)
            )
            capitalize = suffix == "." or (
                "«name" not in mention and rng.random() < 0.2
            )
            parts += [
                mention + suffix,
                word.capitalize() if capitalize else word.lower(),
                *rest,
            ]
        examples.append(_parse_annotations(" ".join(parts), shout=rng.random() < 0.05))
    return examples


def _extract_non_pii_words(corpus_texts: Sequence[str]) -> list[str]:
    """Split texts into words and filter out possible real PII, which would be left unlabelled."""
    words = " ".join(corpus_texts).split(" ")
    cue_indices = [
        i for i, word in enumerate(words) if word.lower().rstrip(".:") in _CUE_WORDS
    ]
    post_cue_indices = {i + offset for i in cue_indices for offset in range(1, 5)}
    return [
        word
        for i, word in enumerate(words)
        if re.fullmatch(r"[^\d@=«»]{1,40}", word)
        and (i not in post_cue_indices or word.islower())
    ]


def _parse_annotations(annotated_text: str, shout: bool) -> tuple[str, list[Span]]:
    """Parse «kind¦value» markup into plain text and spans. ``shout`` uppercases the text."""
    text, spans = "", []
    parts = [*_SPAN_ANNOTATION.split(annotated_text), None, ""]
    for prefix, kind, value in zip(parts[::3], parts[1::3], parts[2::3]):
        prefix, value = (prefix.upper(), value.upper()) if shout else (prefix, value)
        text += prefix + value
        if kind:
            spans.append(Span(kind, len(text) - len(value), len(text), False))
    return text, spans


def _fill_digit_template(rng: random.Random, template: str, digits: str = "") -> str:
    """Fill the template's placeholders from the right with ``digits``, padding with random ones."""
    n_digits = template.count("#")
    digit_iter = iter(
        ("".join(rng.choices(string.digits, k=n_digits)) + digits)[-n_digits:]
    )
    return re.sub("#", lambda _: next(digit_iter), template)


def _generate_proper_noun(rng: random.Random) -> str:
    syllables = (
        rng.choice("bcdfghjklmnprstvw") + rng.choice("aeiou") for _ in range(5)
    )
    return "".join(syllables)[: rng.randint(3, 10)].capitalize()


def _generate_key(
    rng: random.Random, lengths: Sequence[int] = (8, 12, 16, 20, 32, 40)
) -> str:
    return "".join(rng.choices(rng.choice(_ALPHABETS), k=rng.choice(lengths)))


def _generate_repeat_mentions(
    rng: random.Random, kind: str, variants: Sequence[str]
) -> list[str]:
    return [
        f"«{kind}¦{rng.choice(variants)}»"
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 7]))
    ]


def _generate_name_mentions(rng: random.Random) -> list[str]:
    given_name = _generate_proper_noun(rng)
    surname = _generate_proper_noun(rng)
    variants = rng.choice([[surname], [f"{given_name} {surname}", given_name, surname]])
    if rng.random() < 0.2:
        local_part = variants[0].replace(" ", ".").lower()
        address = f"{local_part}@{_generate_proper_noun(rng).lower()}.example"
        return [f"«email¦{address}»", *_generate_repeat_mentions(rng, "name", variants)]
    return [
        f"{rng.choice(CUES['name'])} «name¦{variants[0]}»",
        *_generate_repeat_mentions(rng, "name", variants),
    ]


def _generate_secret_mentions(rng: random.Random) -> list[str]:
    if (draw := rng.random()) < 0.1:
        return [f"{rng.choice(CUES['key'])}«secret¦{_generate_key(rng, [24, 36])}»"]
    if draw < 0.3:
        prefix = rng.choice(KEY_PREFIXES)
        suffix = (
            _generate_key(rng, [16]).upper()
            if prefix.isupper()
            else _generate_key(rng, [35])
        )
        return [f"«secret¦{prefix}{suffix}»"]
    password = _generate_proper_noun(rng) + _fill_digit_template(
        rng, rng.choice(["#", "##", "_####", "!##"])
    )
    value = rng.choice(
        [_generate_key(rng), _generate_key(rng), password, password.lower()]
    )
    assignment = rng.choice(_ASSIGNMENT_TEMPLATES).format(
        rng.choice(CUES["secret"]), f"secret¦{value}"
    )
    return [assignment, *_generate_repeat_mentions(rng, "secret", [value])]


def _generate_phone_mentions(rng: random.Random) -> list[str]:
    digits = _fill_digit_template(rng, "#" * 10)
    local_numbers = [
        _fill_digit_template(rng, template, digits) for template in _LOCAL_PHONE_FORMATS
    ]
    primary_mentions = [
        f"«phone¦+{rng.randint(1, 99)} {rng.choice(local_numbers[:4])}»",
        f"«phone¦{_fill_digit_template(rng, '+# (###) ###-####', digits)}»",
        f"«phone¦{_fill_digit_template(rng, '(###) ###-####', digits)}»",
        f"{rng.choice(CUES['phone'])} «phone¦{rng.choice(local_numbers)}»",
    ]
    return [
        rng.choice(primary_mentions),
        *_generate_repeat_mentions(rng, "phone", local_numbers),
    ]


def _generate_card_mentions(rng: random.Random) -> list[str]:
    payload = _fill_digit_template(
        rng, rng.choice(["", "", " ", "-"]).join(["####", "####", "####", "###"])
    )
    number = next(
        payload + digit for digit in string.digits if is_card(payload + digit)
    )
    return [f"«card¦{number}»", *_generate_repeat_mentions(rng, "card", [number[-4:]])]


def _generate_ip_mentions(rng: random.Random) -> list[str]:
    return [f"«ip¦{'.'.join(str(rng.randrange(256)) for _ in range(4))}»"]


def _generate_adjacent_numbers(rng: random.Random) -> list[str]:
    """Generate adjacent numbers that the regex patterns misread as a single overlong number."""
    return [
        " ".join(
            generate(rng)[0]
            for generate in rng.choices(
                [
                    _generate_phone_mentions,
                    _generate_card_mentions,
                    _generate_ip_mentions,
                ],
                k=2,
            )
        )
    ]


def _generate_hard_negatives(rng: random.Random) -> list[str]:
    noun = _generate_proper_noun(rng)
    key = _generate_key(rng)
    number = _fill_digit_template(rng, rng.choice(_NON_PII_NUMBER_FORMATS))
    value = rng.choice(
        [
            noun,
            noun.upper(),
            f"{noun} {_generate_proper_noun(rng)}",
            key,
            key,
            *[number] * 4,
        ]
    )
    config_key = rng.choice(
        [rng.choice(_PLAIN_KEYS), _generate_proper_noun(rng).lower()]
    )
    assignment = rng.choice(_ASSIGNMENT_TEMPLATES).format(config_key, value)
    prefix, suffix = ("".join(rng.choices(string.punctuation, k=3)) for _ in range(2))
    noisy_mention = f"{_generate_proper_noun(rng).lower()}{prefix} {value}{suffix}"
    false_cue_mention = rng.choice([" ", ", ", ". "]).join(
        [rng.choice(CUES["secret"]), value]
    )
    primary_mention = rng.choice(
        [
            value,
            assignment,
            noisy_mention,
            false_cue_mention if value == noun else value,
        ]
    )
    return [primary_mention, *[value] * rng.choice([0, 0, 1, 2, 5])]


def _generate_repeated_negatives(rng: random.Random) -> list[str]:
    """Repeat a non-PII value so the model learns that repetition alone does not indicate PII."""
    number = _fill_digit_template(rng, rng.choice(_NON_PII_NUMBER_FORMATS))
    value = rng.choice(
        [
            _generate_proper_noun(rng),
            _generate_proper_noun(rng),
            _generate_key(rng),
            number,
        ]
    )
    repeats = [value] * rng.randint(5, 30)
    return rng.choice([repeats, [rng.choice([" ", ", "]).join(repeats)]])
