"""Training data generation for the PII model, for corpora without labelled spans.

Real passages, weakly labelled by patterns, provide examples of ordinary text. Synthetic passages insert
generated names, addresses, numbers and keys into real text, along with hard negatives that resemble them.
"""

import random
import re
import string
from collections.abc import Sequence

from matchlake.llm.pii_patterns import Span, luhn_remainder, find_pattern_spans

# Gazetteers. List membership is a model feature, so the model generalises to listed words unseen in training.
WORD_LISTS = {
    "given": """Ahmed Aisha Alice Amanda Ana Andrea Andrew Anna Antonio Barbara Carlos Carmen Charles Claire
        Daniel David Elena Elizabeth Emily Emma Fatima Francisco George Hannah Hans Helen Ivan James Jane
        Javier Jean Jennifer Jessica John José Joseph Juan Julia Karen Klaus Laura Linda Lucas Luis Maria
        Marie Mary Matthew Michael Mohammed Nancy Olga Olivia Patricia Paul Peter Pierre Priya Richard Robert
        Sarah Sofia Sophie Stefan Susan Thomas Wei William Wolfgang Yuki""".split(),
    "title": "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sra".split(),
    "street": "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square Street Terrace Way".split(),
    "month": "January February March April May June July August September October November December".split(),
    "credential": "access_token api_key apikey client_secret passwd password pwd secret token".split(),
}

# Synthetic example templates, with the labelled span between « and ». Slots: # is a digit, ^ an uppercase
# letter, and {name} a word from WORD_LISTS or a random word or string from _generate_slot_value.
_TEMPLATES = {
    "email": (
        "«{word}.{word}@{word}.com»",
        "«{word}.##@{word}#.{word}.org»",
        "«{word} [at] {word} [dot] com»",
        "«{word}.{word}(at){word}.net»",
        "«{word} at {word} dot com»",
        "«{word} dot {word} at {word} dot org»",
    ),
    "ip": (
        "«{byte}.{byte}.{byte}.{byte}»",
        "«2001:db8::{hex4}:{hex4}»",
        "«2001" + ":{hex4}" * 7 + "»",
    ),
    "card": ("«{card}»",),
    "phone": (
        "«+# (###) ###-####»",
        "«+## ## #### ####»",
        "«(###) ###-####»",
        "«###-###-####»",
        "call «###.###.####»",
        "Tel: «0### #######»",
        "phone «0## #### ####»",
    ),
    "name": (
        "«{given} {Word}»",
        "«{given} ^. {Word}»",
        "{title}. «{Word}»",
        "{title} «{Word} {Word}»",
        "{title}. «{given} {Word}»",
        "my name is «{Word} {Word}»",
        "Dear «{given} {Word}»,",
    ),
    "address": (
        "«{number} {Word} {street}»",
        "«{number} {Word} {Word} {street}»",
        "«{number} {Word} {street}, {Word}, ^^ #####»",
    ),
    "birth_date": (
        "born on «## {month} 19##»",
        "born «{month} ##, 19##»",
        "born on «19##-0#-1#»",
        "date of birth: «0#/1#/19##»",
        "DOB: «1#.0#.19##»",
    ),
    "id_number": ("«###-##-####»", "SSN: «###-##-####»", "passport number «^########»"),
    "bank_account": (
        "«^^## #### #### #### #### ##»",
        "IBAN «^^####################»",
        "account number «##########»",
    ),
    "secret": (
        "{credential}=«{key}»",
        '{credential} = "«{key}»"',
        "{credential}: «{key}»",
        "«AKIA{capitals}»",
    ),
    "harmless": (
        "{number}",
        "in 19##",
        "on ## {month} 20##",
        "{month} ##, 20##",
        "20##-0#-1#",
        "at 1#:3#",
        "version #.#.##",
        "${number}.##",
        "{number},###,###",
        "pages ###-###",
        "ISBN 978-#-###-#####-#",
        "order ########",
        "commit {key}",
        "{word}={number}",
        "{word}: {word}",
        "{Word} {Word}",
        "the {Word} {Word} {Word}",
        "{Word} {Word}, Version #.0",
        "{number} {Word} {Word}",
        "{capitals}",
        "a dot {word}",
    ),
}

# Well-known credential formats: an AWS access key ID, and a long value assigned to a credential name.
_CREDENTIALS = "|".join(WORD_LISTS["credential"])
_KNOWN_SECRET = re.compile(
    rf'\b(AKIA[A-Z0-9]{{16}})\b|\b(?:{_CREDENTIALS}) ?[=:] ?"?(\w{{8,}})'
)


def weakly_marked(passage: str) -> tuple[str, list[Span]]:
    """Return the passage and its weak labels: the spans matched by the PII and credential patterns."""
    secrets = [
        ("secret", *match.span(match.lastindex))
        for match in _KNOWN_SECRET.finditer(passage)
    ]
    return passage, find_pattern_spans(passage) + secrets


def generate_synthetic_examples(
    contexts: Sequence[str], count: int, seed: int
) -> list[tuple[str, list[Span]]]:
    """Generate ``count`` labelled passages, each a filled template surrounded by a few context words."""
    rng, examples = random.Random(seed), []
    templates = [
        (kind, template)
        for kind, kind_templates in _TEMPLATES.items()
        for template in kind_templates
    ]
    contexts = [
        passage for passage, spans in map(weakly_marked, contexts) if not spans
    ] or [""]
    for i in range(count):
        kind, template = templates[i % len(templates)]
        rendered = re.sub(
            r"[#^]|\{(\w+)\}",
            lambda slot: _generate_slot_value(slot[1] or slot[0], rng),
            template,
        )
        words = rng.choice(contexts).split()
        pos = rng.randint(0, len(words))
        before, after = (
            words[max(0, pos - rng.randint(0, 4)) : pos],
            words[pos : pos + rng.randint(0, 3)],
        )
        parts = [
            part.replace("«", "").replace("»", "")
            for part in (" ".join(before), " ".join(after))
        ]
        passage = (
            f"{parts[0]} {rendered}{rng.choice(['', '', '.', ','])} {parts[1]}".strip()
        )
        spans = (
            [(kind, passage.index("«"), passage.index("»") - 1)]
            if "«" in passage
            else []
        )
        examples.append((passage.replace("«", "").replace("»", ""), spans))
    return examples


def _generate_slot_value(slot: str, rng: random.Random) -> str:
    def random_string(alphabet: str, length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    hex_digits = "0123456789abcdef"
    match slot:
        case "#" | "^":
            return random_string(
                string.digits if slot == "#" else string.ascii_uppercase, 1
            )
        case "word" | "Word":
            word = random_string(string.ascii_lowercase, rng.randint(3, 10))
            return word.title() if slot == "Word" else word
        case "number" | "byte":
            return str(
                rng.randrange(1, 256 if slot == "byte" else 10 ** rng.randint(1, 4))
            )
        case "hex4":
            return random_string(hex_digits, 4)
        case "capitals":
            return random_string(string.ascii_uppercase + "234567", 16)
        case "key":
            return random_string(
                rng.choice([hex_digits, string.ascii_letters + string.digits]),
                rng.randint(8, 44),
            )
        case "card":
            payload = "4" + random_string(string.digits, 14)
            return payload + str(-luhn_remainder(payload + "0") % 10)
    return rng.choice(WORD_LISTS[slot])
