"""Synthetic training data for the PII classifier, for corpora without annotations.

Synthetic addresses and numbers, along with non-PII lookalikes (hard negatives), are inserted into corpus excerpts.
"""

import random
import re
import string
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from isotherm.llm.pii_features import PII_CUES
from isotherm.llm.pii_patterns import KINDS, extract_digits, passes_luhn
from isotherm.llm.samples import sample_excerpts
from isotherm.llm.spans import SPANS_ARROW_TYPE, SPANS_TYPE, Span

# Template placeholders: # is any digit, N a digit from 2 to 9, O an octet (0-255), H a hexadecimal digit, W a word,
# S a top-level domain, Y a year and M a number from 01 to 12. Templates are separated by "|".
_PII_TEMPLATES = {
    "email": "W@W.S|W.W##@W.W.S|Wé.W@W.S|W @ W.S|W [at] W [dot] S|W.W(at)W.S|W[at]W[.]S|W at W dot S|"
    "W dot W at W dot S|W (at) W (dot) S",
    "ip": "O.O.O.O|O[.]O[.]O[.]O|O.O.O[.]O|2HHH:HHH:HHHH:HH:HHHH:HHH:HHHH:HHHH|2HHH:HHH::HHHH:H|fe80::HHH:HHHH:HHHH|"
    "2HHH:HHH::H",
    "card": "4###############|5###############|4### #### #### ####|5### #### #### ####|4###-####-####-####|"
    "6###-####-####-####|37## ###### #####|34#############|4############|4###.####.####.####|5###/####/####/####",
    "phone": "(N##) N##-####|N##-N##-####|N##.N##.####|1-N##-N##-####|+1 (N##) N##-####|+N# ## #### ####|+N##########|"
    "0## #### ####|0# ## ## ## ##|0###/#######|0## ########|(+N#) ### ### ###|00N# ### #######",
}
# These templates count as PII only when preceded by a cue word.
_CONTEXT_DEPENDENT_TEMPLATES = {
    "email": "W at W.S",
    "phone": "N#########|0##########|N##-####|N## ### ###",
}
_NON_PII_TEMPLATES = {
    "order|invoice|serial|tracking|ref|id": "#######|##########|#############|################|###-#######-#######|"
    "####-####-####|Y-######|#### #### #### ####|N##-####|##################",
    "isbn": "978-#-###-#####-#|978##########|#-###-#####-#",
    "date|on|from": "Y-M-M|M.M.Y|M/M/Y|Y-M-M M:M:M|M:M:M|Y-Y|Y Y Y|M.M.Y M.M|1#########",
    "version|build|section": "#.#.#.####|#.#.#.#.#|##.#.####.###|9##.O.O.O|HH:HH:HH:HH:HH:HH|H::H",
    "total|price|about": "# ### ###|N## ### ###|##.###.###|#.########|#####.##|O O O O O|## ## ## ##|#.## #.## #.##",
    "available|hosted|online|look": "W at W.S|at W.S|at www.W.S|W at M.M|W@#.#.#|W @ #.##",
}
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "de", "fr", "es", "io", "info")
_CUE_CONNECTORS = (" ", ": ", " is ", " no. ", " me on ")
_MAX_EXCERPTS = 500
_EXCERPT_CHARS = 120


def generate_annotated_examples(docs: DataFrame, size: int = 4000) -> DataFrame:
    """Generate ``size`` rows of ``text`` and ground-truth ``spans``, with context words from at most 500 excerpts."""
    excerpt_text = " ".join(
        row["text"]
        for row in sample_excerpts(docs, _MAX_EXCERPTS, _EXCERPT_CHARS).collect()
    )
    # Exclude words with digits or an at sign, since they could be unlabelled PII.
    words = re.findall(r"(?<!\S)[^\W\d_]+[.,]?(?!\S)", excerpt_text) or ["text"]
    return docs.sparkSession.range(size).mapInArrow(
        partial(_generate_example_batches, words=words),
        f"text string, spans {SPANS_TYPE}",
    )


def _generate_example_batches(
    batches: Iterator[pa.RecordBatch], words: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, spans = zip(
            *(
                _generate_example(random.Random(seed), words)
                for seed in batch["id"].to_pylist()
            )
        )
        yield pa.record_batch(
            {"text": pa.array(texts), "spans": pa.array(spans, SPANS_ARROW_TYPE)}
        )


def _generate_example(rng: random.Random, words: list[str]) -> tuple[str, list[Span]]:
    text, spans = "", []
    for _ in range(3):
        start = rng.randrange(len(words))
        text += "".join(
            f"{word} " for word in words[start : start + rng.choice((0, 1, 3, 5, 5, 5))]
        )
        has_cue = rng.random() < 0.5
        if rng.random() < 0.5:
            kind = rng.choice(KINDS)
            cues = PII_CUES[kind]
            templates = _PII_TEMPLATES[kind]
            if has_cue and rng.random() < 0.4:
                templates = _CONTEXT_DEPENDENT_TEMPLATES.get(kind, templates)
        else:
            joined_cues, templates = rng.choice(list(_NON_PII_TEMPLATES.items()))
            kind, cues = None, joined_cues.split("|")
        if has_cue:
            text += rng.choice(cues) + rng.choice(_CUE_CONNECTORS)

        template = rng.choice(templates.split("|"))
        value = _fill_template(template, rng)
        while kind == "card" and not passes_luhn(extract_digits(value)):
            value = _fill_template(template, rng)
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + rng.choice((" ", " ", " ", ". ", ", ", "\n"))
    return text.rstrip(), spans


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.randint(0, 9),
        "N": lambda: rng.randint(2, 9),
        "O": lambda: rng.randint(0, 255),
        "H": lambda: f"{rng.randrange(16):x}",
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 10))),
        "S": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
        "Y": lambda: rng.randint(1950, 2030),
        "M": lambda: f"{rng.randint(1, 12):02}",
    }
    return "".join(
        str(generators[symbol]()) if symbol in generators else symbol
        for symbol in template
    )
