"""Synthetic annotated texts that teach the default tagger the context cues for names and secrets.

Names, places and secrets are random strings, so the tagger can learn only from context. Each name
appears once with a cue and otherwise in the same contexts as a place, which trains the skip edges.
"""

from __future__ import annotations

import random
import re
from string import ascii_letters, digits
from typing import NamedTuple

from tablevet.llm.pii_patterns import Span

# Sentence templates: {} is the name, place or code, ~ two filler words and ^ a capitalised one.
_NAME_TEMPLATES = """My name is {}.|Dear {},|Hello {},|Hi {},|Regards, {}|Sincerely,\n{}|Name: {}
|Author: {}|Patient: {}|It was written by {}.|Signed by {}.|Please contact {} soon.|I am {}.
|Mr. {} came.|Mr {} ~.|Mrs. {} left.|~ Mrs {} ~.|Ms. {} ~.|~ Dr. {} ~.|Dr {} ~.|~ Prof. {}.
|{} was born here.|A man named {} ~.|A woman named {} ~.|My friend {} ~.|Our colleague {} ~.
|Mein Name ist {}.|Ich heiße {}.|Herr {} ~.|~ Frau {} ~.|Je m'appelle {}.|Monsieur {} ~.
|~ Madame {} ~.|Me llamo {}.|Mi nombre es {}.|El señor {} ~.|La señora {} ~."""
_MENTION_TEMPLATES = """{} ~.|~ {} ~.|~ {}.|~, {}, ~.|{} is far away.|We know {} well.|~ of {} ~.|~ to {} ~.
|~ and {} ~.|~ with {} ~.|~ from {} and ~.|{}'s ~.|~ de {} ~.|~ und {} ~.|{} was ~.|~ by {}.
|^ {} ~.|^ {} ~.|Then {} ~.|The {} ~.|^: {}|~ is {}.|~ "{}" ~.|~ ({}) ~.|~ {}, ~.|{}, ~.|{}."""
_SECRET_TEMPLATES = """~ token = "{}" ~.|token = "{}"|token: {}|~ token={} ~.|The password is {}.
|password: {}|password = "{}"|~ password={} ~.|api_key = "{}"|api_key={}|The API key is {}.
|secret = '{}'|secret: {}|Authorization: Bearer {}|Passwort: {}|mot de passe : {}|contraseña: {}"""
_CODE_MENTION_TEMPLATES = """~ {} ~.|Use {} for ~.|~ "{}" ~.|{}|~ is {}.|~: {}|~ = "{}" ~.|~={}|~ {}.
|~, {} ~."""
_FILLER_TEMPLATES = """~.|~.|~.|~, ~.|~!|~?|The ~.|And ~.|It is ~.|This ~.|In ~.|De ~.|Die ~.|La ~.
|I ~.|A ~.|Dear Customer,|Dear Sir,|Hello World!|I am Sorry.|Please contact Support.|~ dear.
|~ name.|~ hello.|~ hi.|~ herr.|~ named.|~ contact.|~ on Monday.|~ token.|^.|^ ~."""
_COMMON_WORDS = (
    "the of and to in a is was it that with by from this de la die und el".split()
)
_SYLLABLES = (
    "an bel cor da en fi gor ha is jo ka lin mé no or pa ri sö ti ul ve wy".split()
)


class Example(NamedTuple):
    """A training text with its annotated name and secret spans."""

    text: str
    spans: list[Span]


def generate_seed_examples(count: int = 800, seed: int = 0) -> list[Example]:
    """Generate ``count`` short annotated documents, deterministically for a given ``seed``."""
    rng = random.Random(seed)
    return [_generate_example(rng) for _ in range(count)]


def _generate_example(rng: random.Random) -> Example:
    def make_word() -> str:
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(3, 4)))

    doc_words = [make_word() for _ in range(3)]

    def make_filler() -> str:
        recurring_words = rng.choice(doc_words), rng.choice(_COMMON_WORDS)
        return rng.choice((make_word(), make_word(), *recurring_words))

    def make_proper_name() -> str:
        return " ".join(make_word().title() for _ in range(rng.choice((1, 1, 2, 2, 3))))

    def make_code() -> str:
        alphabet = rng.choice((ascii_letters + digits, "abcdef" + digits))
        body = rng.choices(alphabet, k=rng.choice((6, 10, 22, 38)))
        return "".join([rng.choice("abcdef"), *body, rng.choice(digits)])

    def make_sentence(
        templates: str, value: str = "", kind: str | None = None
    ) -> tuple:
        template = rng.choice(templates.split("|")).rstrip("\n")
        template = re.sub(
            r"\^", lambda _: make_filler().title(), re.sub("^~", "^ ~", template)
        )
        return (
            re.sub("~", lambda _: f"{make_filler()} {make_filler()}", template),
            value,
            kind,
        )

    def make_variant(name: str) -> str:
        return rng.choice((name, name, *name.split(), name.split()[-1].upper()))

    sentences = [make_sentence(_FILLER_TEMPLATES) for _ in range(rng.randint(2, 6))]
    for kind in rng.choices(("name", None), k=2):
        name = make_proper_name()
        sentences.append(
            make_sentence(_NAME_TEMPLATES if kind else _MENTION_TEMPLATES, name, kind)
        )
        n_repeats = rng.choice((0, 0, 0, 1, 2, 6))
        sentences += [
            make_sentence(_MENTION_TEMPLATES, make_variant(name), kind)
            for _ in range(n_repeats)
        ]
    value, kind = make_code(), rng.choice(("secret", None))
    sentences.append(
        make_sentence(
            _SECRET_TEMPLATES if kind else _CODE_MENTION_TEMPLATES, value, kind
        )
    )
    sentences += [
        make_sentence(_CODE_MENTION_TEMPLATES, value, kind)
        for _ in range(rng.choice((0, 0, 1)))
    ]
    if rng.random() < 0.2:
        # Negative examples: headings and all-caps text are capitalised but are not names.
        separator = "".join(rng.choices("!#*|-$%.,", k=rng.randint(0, 3))) + " "
        heading = separator.join(
            rng.choices([make_filler(), make_filler(), make_filler()], k=6)
        )
        sentences.append((rng.choice((str.upper, str.title))(heading), "", None))

    text, spans = "", []
    for template, value, kind in rng.sample(sentences, len(sentences)):
        if kind:
            start = len(text) + template.index("{}")
            spans.append(Span(kind, start, start + len(value)))
        text += template.format(value) + (
            rng.choice("  \n") if template[-1] in ".!?" else "\n"
        )
    return Example(text.rstrip(), spans)
