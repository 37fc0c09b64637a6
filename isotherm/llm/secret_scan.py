"""Finding keys and passwords in text, with built-in functions only.

Fixed patterns find the well-known shapes. Other tokens are put before two character Markov
models, one of random strings and one of ordinary identifiers, and are secrets if the first explains
them far better.
"""

import operator
import string
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    initcap,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from isotherm.functions.columns import bind_once
from isotherm.llm.expressions import constant_array, prefix_scan
from isotherm.llm.samples import sample_excerpts


class _Rule(NamedTuple):
    """The secret is the ``group`` that ends a match. It is dropped if it is shorter than ``min_length``."""

    pattern: str
    group: int = 0
    min_length: int = 0


_RULES = {
    "assign": _Rule(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": _Rule("AKIA[A-Z0-9]{16,}"),
    "hex": _Rule("[0-9a-f]{24,}"),
}
_KEY_CHARACTERS = "A-Za-z0-9+/_-"
_PASSWORD_SYMBOLS = "!@#$%^&*?~"
_MIN_LENGTH = 10
RULE_KINDS = tuple(_RULES)
KINDS = (*RULE_KINDS, "random")

# The states of a model are the ASCII codes. Zero stands for the start of a token.
_NUM_STATES = 128

_RANDOM_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
    string.ascii_letters + string.digits + _PASSWORD_SYMBOLS,
)
# Words that names in programs and paths are often made of.
_PROGRAMMING_TERMS = """
abstract access account adapter address application argument array async attribute authentication background batch
binary block browser buffer build cache callback channel check class client column command component configuration
connection content context controller convert count create current customer database default delete description
development directory display document download element encoding engine environment error event exception execute
export factory field file filter folder format function generate get global group handler header helper http image
implementation import index information initialize input instance interface international item java json key layout
length library link list load local lookup manager mapping maximum memory message method model module name network
next node number object option output package parameter parse path platform position process product project property
provider public query queue read record reference register release request resource response result return search
security select server service session set settings size source start status storage stream string support system
table target template test text thread timeout type update user utils validate value version view window with worker
""".split()


@dataclass(frozen=True)
class SecretScanner:
    """``log_ratios[a, b]`` says how much likelier character ``b`` follows ``a`` in a random string, as a logarithm.

    Tokens of ``min_length`` characters or more are scored, and are secrets from ``min_log_ratio`` upwards.
    """

    log_ratios: np.ndarray
    min_log_ratio: float = 12.0
    min_length: int = _MIN_LENGTH

    @classmethod
    def fit(
        cls, samples: DataFrame, smoothing: float = 0.02, min_length: int = _MIN_LENGTH
    ) -> "SecretScanner":
        """Count the character pairs in every ``token``, for the model that the boolean ``is_random`` names.

        Rows with a null are passed over. ``smoothing`` is the probability that each model keeps
        for unseen characters. Without samples both models are equal, and only the patterns find anything.
        """
        pairs = samples.dropna(subset=["token", "is_random"]).select(
            col("is_random").cast("int"),
            explode(_transition_indices(col("token"))).alias("transition"),
        )
        counts = np.zeros((2, _NUM_STATES * _NUM_STATES))
        for is_random, transition, count in (
            pairs.groupBy("is_random", "transition").count().collect()
        ):
            counts[is_random, transition] = count
        counts = counts.reshape(2, _NUM_STATES, _NUM_STATES) + 1e-9
        ordinary, random = (1 - smoothing) * counts / counts.sum(
            axis=2, keepdims=True
        ) + smoothing / _NUM_STATES
        return cls(np.log(random / ordinary).round(4), min_length=min_length)

    def log_ratio(self, token: Column) -> Column:
        """The log-likelihood of a token as a random string, less that as an ordinary identifier."""
        table = constant_array(self.log_ratios.ravel().tolist(), "double")
        return aggregate(
            _transition_indices(token),
            lit(0.0),
            lambda so_far, transition: so_far + table[transition],
        )

    def find(self, text: Column, whole_matches: bool = False) -> Column:
        """The spans of the secrets in a whole text, by start and then in the order of ``KINDS``.

        Every match of a pattern is there, even where patterns overlap. The models add the kind
        ``random``, unless a pattern has marked that whole token. A null or empty text has no spans.

        A token with password symbols is scored both whole and in the parts between them, so that
        ordinary text next to a key, as in a URL, cannot hide it.

        The span of an assignment is its value, which suits redaction. With ``whole_matches`` it starts at the name.
        """
        whole = coalesce(text, lit(""))
        by_rule = [
            _find_rule_spans(
                whole,
                kind,
                rule,
                lambda secret, least=rule.min_length: length(secret) >= least,
                whole_matches,
            )
            for kind, rule in _RULES.items()
        ]
        by_model = [
            _find_rule_spans(
                whole,
                "random",
                rule,
                lambda token: self.log_ratio(token) >= self.min_log_ratio,
            )
            for rule in _candidates(self.min_length)
        ]
        return bind_once(
            sort_array(concat(*by_rule, *by_model)), _drop_nested_model_spans
        )


def generate_labelled_samples(docs: DataFrame, size: int = 5000) -> DataFrame:
    """``token`` and ``is_random``: training samples for a corpus that comes without any.

    There are ``size`` random strings in the usual alphabets of keys and passwords. The ordinary identifiers are
    written in the usual styles, from ``size`` phrases of program words and from short excerpts of at
    most ``size`` documents, so that the long words of the corpus's own languages count as ordinary.
    """
    numbers = docs.sparkSession.range(size)

    def draw(choices: Column, *salt: Column) -> Column:
        return choices[pmod(xxhash64("id", *salt), F.size(choices)).cast("int")]

    alphabet = draw(array(*[split(lit(letters), "") for letters in _RANDOM_ALPHABETS]))
    random = array_join(
        transform(sequence(lit(1), lit(40)), lambda place: draw(alphabet, place)), ""
    )
    program_phrase = array(
        *[
            draw(constant_array(_PROGRAMMING_TERMS, "string"), lit(place))
            for place in range(4)
        ]
    )
    corpus_phrase = regexp_extract_all(
        "text", lit(r"(?<=\s)[A-Za-z][a-z]*(?=[.,]?\s)"), 0
    )
    phrases = numbers.select(program_phrase.alias("words")).union(
        sample_excerpts(docs, size, 80).select(corpus_phrase)
    )

    snake = lower(array_join("words", "_"))
    number = pmod(xxhash64("words"), lit(10**8)).cast("string")

    def symbol(place: Column) -> Column:
        return lit(list(_PASSWORD_SYMBOLS))[
            pmod(xxhash64("words", place), len(_PASSWORD_SYMBOLS)).cast("int")
        ]

    # Symbols also stand between plain words and in runs, so they must not be evidence by themselves.
    punctuated = array_join(
        transform("words", lambda word, place: concat(symbol(place), word)), ""
    )
    styles = array(
        snake,
        upper(snake),
        array_join("words", "/"),
        concat_ws("-", "words", number),
        array_join(transform("words", lambda word: initcap(word)), ""),
        number,
        concat(punctuated, symbol(lit(-1)), symbol(lit(-2))),
    )
    ordinary = phrases.select(
        explode(styles).alias("token"), lit(False).alias("is_random")
    )
    return ordinary.union(numbers.select(random, lit(True)))


def _candidates(min_length: int) -> tuple[_Rule, _Rule]:
    """Runs of key characters, and runs that have at least one password symbol among them."""
    key = f"[{_KEY_CHARACTERS}]"
    either = f"[{_PASSWORD_SYMBOLS}{_KEY_CHARACTERS}]"
    with_symbol = f"(?<!{either})(?={key}*+[{_PASSWORD_SYMBOLS}])"
    return _Rule(f"{key}{{{min_length},}}=*"), _Rule(
        f"{with_symbol}{either}{{{min_length},}}=*"
    )


def _transition_indices(token: Column) -> Column:
    """Each character with the one before it, as an index into a model. All beyond ASCII are one state."""

    def paired(states: Column) -> Column:
        return transform(
            states,
            lambda state, n: coalesce(get(states, n - 1), lit(0)) * _NUM_STATES + state,
        )

    return bind_once(
        transform(
            split(token, ""), lambda one: F.least(F.ascii(one), lit(_NUM_STATES - 1))
        ),
        paired,
    )


def _find_rule_spans(
    text: Column,
    kind: str,
    rule: _Rule,
    accept: Callable[[Column], Column],
    whole_matches: bool = False,
) -> Column:
    """The matches whose secret ``accept`` approves. The lengths of all earlier matches and gaps give a position."""

    def located(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, F.size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)),
            operator.add,
        )
        return when(
            F.size(matches) > 0,
            zip_with(matches, F.slice(ends, 2, F.size(matches)), span),
        )

    def span(match: Column, end: Column) -> Column:
        secret = (
            regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        start = end - length(match if whole_matches else secret)
        order = lit(KINDS.index(kind))
        # Of two spans with the same start and kind, the longer sorts first.
        fields = (
            start.alias("start"),
            order.alias("kind"),
            (-end).alias("rank"),
            end.alias("end"),
        )
        return when(accept(secret), struct(*fields))

    return coalesce(
        array_compact(
            bind_once(regexp_extract_all(text, lit(rule.pattern), 0), located)
        ),
        array(),
    )


def _drop_nested_model_spans(ordered: Column) -> Column:
    """The final spans, less those of the models that lie within an earlier one."""

    def finished(span: Column) -> Column:
        bounds = [span[name].alias(name) for name in ("start", "end")]
        return struct(
            lit(list(KINDS))[span["kind"]].alias("kind"),
            *bounds,
            by_rule(span).alias("by_rule"),
        )

    def by_rule(span: Column) -> Column:
        return span["kind"] < len(RULE_KINDS)

    def news(reach: Column) -> Column:
        return F.filter(
            ordered, lambda span, index: by_rule(span) | (span["end"] > reach[index])
        )

    return transform(bind_once(prefix_scan(ordered["end"], greatest), news), finished)
