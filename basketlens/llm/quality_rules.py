"""Document quality rules: repetition counts and divergence from language references."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.common import let, split_words, stored, unused_name

#: Frequent function words by language.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "on", "with"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "ist"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"),
}
WORDS = tuple(sorted({w for words in COMMON_WORDS.values() for w in words}))

#: Character classes of the histogram, each as the runs of characters outside it: capitals,
#: digits, the symbols ``#*$%&|<>`` and other punctuation. The rest has a class of its own.
OUTSIDE_CLASSES = (r"\P{Lu}++", r"\P{Nd}++", r"[^#*$%&|<>]++", r"[\P{P}#*%&]++")
#: The histogram of words starts with all words that are not listed.
HISTOGRAMS = {"characters": len(OUTSIDE_CLASSES) + 1, "words": len(WORDS) + 1}

#: By so much over the number of words, the squared distance of a short text from its own
#: language's reference is larger on average, as it holds each common word by chance.
CHANCE = len(COMMON_WORDS["en"]) / (8 * log(2))


def window_hashes(words: Column, window: int) -> Column:
    """A hash of every run of ``window`` words, each made from the hashes of two shorter runs."""

    def joined(hashes: Column, step: int) -> Column:
        return let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step))))

    hashes, width = F.transform(words, lambda w: F.xxhash64(w)), 1
    while width < window:
        step = min(width, window - width)
        hashes, width = joined(hashes, step), width + step
    return F.slice(hashes, 1, F.greatest(F.size(words) - window + 1, F.lit(0)))


def repeated_words(words: Column, window: int = 8) -> Column:
    """Words that lie in a window of ``window`` words found twice or more in the text."""

    def covered(hashes: Column) -> Column:
        places = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))

        def marked(ordered: Column) -> Column:
            same = lambda i, j: F.coalesce(F.get(ordered, i)["h"] == F.get(ordered, j)["h"], F.lit(False))
            found = F.filter(F.transform(ordered, lambda _, i: i), lambda i: same(i, i - 1) | same(i, i + 1))
            return F.sort_array(F.transform(found, lambda i: F.get(ordered, i)["i"]))

        spans = F.aggregate(
            let(F.sort_array(places), marked),
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda s, i: F.struct((i + window).alias("end"), (s["n"] + i + window - F.greatest(i, s["end"])).alias("n")),
        )
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(spans["n"])

    return F.when(F.size(words) < window, 0).otherwise(let(window_hashes(words, window), covered)).cast("long")


def occurrences(listed: Column, word: str) -> Column:
    """How often a word stands in a list written as one string, each word between two spaces of its own."""
    return ((F.length(listed) - F.length(F.replace(listed, F.lit(f" {word} ")))) / (len(word) + 2)).cast("int")


def measured(docs: DataFrame, text_col: str, prefix: str) -> DataFrame:
    """The input with its text's repetition counts and histograms."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    name = lambda n: f"{prefix}{n}"
    staged = docs.withColumn(name("list"), split_words(text))
    words = F.col(name("list"))
    classes = F.array(*(F.char_length(F.regexp_replace(text, c, "")) for c in OUTSIDE_CLASSES))
    common = F.filter(F.transform(words, F.lower), lambda w: w.isin(*WORDS))
    listed = F.concat(F.lit(" "), F.array_join(common, "  "), F.lit(" "))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    columns = {
        "n_words": F.size(words).cast("long"), "word_chars": F.char_length(F.array_join(words, "")).cast("long"), "classes": classes,
        "words": let(listed, lambda c: F.array(*(occurrences(c, word) for word in WORDS))),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(words),
    }
    staged = staged.withColumns({name(k): v for k, v in columns.items()}).drop(name("list"))
    rest = F.greatest(F.col(name("word_chars")) - F.aggregate(name("classes"), F.lit(0), lambda a, b: a + b), F.lit(0))
    histogram = F.concat(F.array(rest), F.col(name("classes")).cast("array<bigint>"))
    others = F.col(name("n_words")) - F.aggregate(name("words"), F.lit(0), lambda a, b: a + b)
    staged = staged.withColumn(name("words"), F.concat(F.array(others), F.col(name("words")).cast("array<bigint>")))
    return staged.withColumn(name("characters"), histogram).withColumn(name("n_symbols"), F.get(name("classes"), F.lit(2)).cast("long")).drop(name("classes"))


def shares(histogram: Column) -> Column:
    """A histogram as shares of its sum; all zero if it is empty."""
    return let(F.aggregate(histogram, F.lit(0.0), lambda a, b: a + b), lambda n: F.transform(histogram, lambda x: x / F.greatest(n, F.lit(1.0))))


def divergence(p: Column, q: list[float]) -> Column:
    """Jensen-Shannon distance (0 to 1) between shares p and a fixed distribution q."""
    against = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    parts = F.zip_with(p, F.lit(q).cast("array<double>"), lambda x, y: against(x, (x + y) / 2) + against(y, (x + y) / 2))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def language_references(measures: DataFrame, lang_col: str, prefix: str, min_words: int = 20) -> list[dict]:
    """The typical histograms of each language with a list of common words, from measured documents.

    They hold the median share of each bin over all documents of the language, scaled to
    a sum of one, so junk shifts them little.
    """
    known = measures.where(F.col(lang_col).isin(*COMMON_WORDS) & (F.col(f"{prefix}n_words") >= min_words))
    rows = known.select(F.col(lang_col).alias("language"), *(shares(F.col(f"{prefix}{h}")).alias(h) for h in HISTOGRAMS))
    medians = [F.percentile_approx(F.get(h, F.lit(i)), 0.5, 1000).alias(f"{h}{i}") for h, n in HISTOGRAMS.items() for i in range(n)]
    references = []
    for row in rows.groupBy("language").agg(*medians).collect():  # one row per listed language
        bins = {h: [row[f"{h}{i}"] for i in range(n)] for h, n in HISTOGRAMS.items()}
        references.append({h: [x / (sum(values) or 1.0) for x in values] for h, values in bins.items()})
    return references


def judge(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", verdict_col: str = "quality",
    max_character_distance: float = 0.2, max_word_distance: float = 0.2, min_characters: int = 250,
    keep_text: bool = True,
) -> DataFrame:
    """The input and a struct column ``verdict_col``: counts, distances and verdict of each row.

    n_words, word_chars (characters in words), n_symbols (``#*$%&|<>``), n_dup_lines (lines
    with a word that equal an earlier line) and n_repeat_words (words in 8-word windows
    found twice or more). base_failed: under 20 words, or over 30 % repeated words.

    The shares of character classes, and of common and all other words, are compared with
    every language's reference, taken from all documents of that language; the smallest
    Jensen-Shannon distance counts. That of characters is only judged from
    ``min_characters`` characters on. That of words has a limit which is higher for short
    texts, by what chance adds; a longer text without any common word is over it. Texts in a
    language without listed words are only judged on characters. kept: not
    base_failed, and no judged distance over its limit. Null texts count as empty and fail;
    without any reference, no distance is judged. Every row is judged by itself, repeated or not. ``verdict_col`` must be new.

    Each text is measured once: the measures are stored with the input's columns, and both
    the references and the verdicts start from them. Without ``keep_text`` the text is
    neither stored nor returned.
    """
    prefix = unused_name(docs, "quality_")
    columns = [c for c in docs.columns if keep_text or c != text_col]
    rows = measured(docs, text_col, prefix)
    rows = stored(rows if keep_text else rows.drop(text_col), "text_measures")
    references = language_references(rows, lang_col, prefix)
    rows = rows.withColumns({f"{prefix}{h}_shares": shares(F.col(f"{prefix}{h}")) for h in HISTOGRAMS})
    closest = {h: F.least(F.lit(1.0), F.lit(1.0), *(divergence(F.col(f"{prefix}{h}_shares"), r[h]) for r in references)) if references else F.lit(0.0) for h in HISTOGRAMS}
    rows = rows.withColumns({f"{prefix}{h}_distance": d for h, d in closest.items()})
    at = lambda n: F.col(prefix + n)
    failed = (at("n_words") < 20) | (100 * at("n_repeat_words") > 30 * at("n_words"))
    odd = (at("word_chars") >= min_characters) & (at("characters_distance") > max_character_distance)
    unlisted = F.col(lang_col).isNotNull() & ~F.col(lang_col).isin(*COMMON_WORDS)
    odd = odd | (~unlisted & (at("words_distance") ** 2 > max_word_distance**2 + CHANCE / F.greatest(at("n_words"), F.lit(1))))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "characters_distance", "words_distance")
    verdict = F.struct(*(at(c).alias(c) for c in counts), failed.alias("base_failed"), (~failed & ~odd).alias("kept"))
    # A filter on a generated column stays above it; on a plain one, it would compute the distances anew for each limit.
    return rows.select(*(F.col(f"`{c}`") for c in columns), F.explode(F.array(verdict)).alias(verdict_col))
