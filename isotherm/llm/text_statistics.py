"""Counts that describe a whole text, from built-in functions only."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from isotherm.functions.columns import bind_once
from isotherm.llm.expressions import has_word, words

REPEAT_WINDOW = 5


def text_statistics(text: Column) -> Column:
    """A struct of counts, all zero for a null or empty text.

    - ``n_words``, and ``word_chars``, the code points in them
    - ``n_symbols``: the characters ``#*$%&|<>``
    - ``n_dup_lines``: the lines with a word that equal an earlier line
    - ``n_repeat_words``: the words in a window of five words that occurs more than once, the first time included
    - ``n_letters``, and ``n_capitals`` among them
    - ``n_lines``: the lines with a word
    """
    whole = coalesce(text, lit(""))
    lines = F.filter(split(whole, "\n"), has_word)

    def characters(character_class: str) -> Column:
        return length(regexp_replace(whole, f"[^{character_class}]+", ""))

    def counts(all_words: Column) -> Column:
        named = {
            "n_words": size(all_words),
            "word_chars": length(array_join(all_words, "")),
            "n_symbols": characters("#*$%&|<>"),
            "n_dup_lines": bind_once(lines, _count_duplicates),
            "n_repeat_words": bind_once(
                _windows(all_words), _count_words_in_repeated_windows
            ),
            "n_letters": characters(r"\p{L}"),
            "n_capitals": characters(r"\p{Lu}"),
            "n_lines": size(lines),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in named.items()]
        )

    return bind_once(words(whole), counts)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _windows(all_words: Column) -> Column:
    firsts = F.slice(
        all_words, 1, greatest(size(all_words) - (REPEAT_WINDOW - 1), lit(0))
    )
    return transform(
        firsts,
        lambda _, at: concat_ws(
            " ", *[all_words[at + n] for n in range(REPEAT_WINDOW)]
        ),
    )


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Sorting puts equal windows side by side, so even a very long text takes no more than a sort."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(one: Column, index: Column) -> Column:
            return one["window"].isin(
                get(ordered, index - 1)["window"], get(ordered, index + 1)["window"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        fresh = transform(
            starts,
            lambda start, n: least(start - get(starts, n - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(fresh, lit(0), lambda so_far, more: so_far + more)

    numbered = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    return when(_count_duplicates(windows) == 0, 0).otherwise(
        bind_once(bind_once(sort_array(numbered), repeated_starts), covered)
    )
