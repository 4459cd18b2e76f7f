"""Find credentials in texts, with Spark's own functions only.

Three patterns find what has the form of a secret: a value assigned to a name
such as password, a cloud access key, and a long hexadecimal number. Other long
tokens are judged by their randomness. A battery of tests asks whether a token
can be a uniform draw from its encoding's alphabet: chi-squared over symbols
and over classes of symbols, runs above and below the middle of the alphabet,
and serial correlation. Tokens that fail are ordinary text and are dismissed;
those left are reported. Dismissals are chosen by false-discovery control over
the tokens of a document, weighted by length, because short tokens give the
tests less to work with: at most FALSE_DISMISSALS of the dismissed tokens are
expected to be random after all.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]+"
HEX_RUN = r"[0-9a-f]{16,}"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
FALSE_DISMISSALS = 0.05

DIGITS, UPPER, LOWER, SIGNS = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "+/-_="


@dataclass(frozen=True)
class Encoding:
    """pattern: tokens that may be of this encoding; classes: its symbols."""

    pattern: str
    classes: tuple[str, ...]

    @property
    def alphabet(self) -> str:
        return "".join(self.classes)


# The first encoding whose pattern fits a token is taken for its own.
ENCODINGS = (
    Encoding("^[0-9a-f]+$", (DIGITS, "abcdef")),
    Encoding("^[0-9A-F]+$", (DIGITS, "ABCDEF")),
    Encoding("^[A-Z2-7]+=*$", ("234567", UPPER)),
    Encoding("^[0-9a-z]+$", (DIGITS, LOWER)),
    Encoding("^[0-9A-Za-z]+$", (DIGITS, UPPER, LOWER)),
    Encoding("", (DIGITS, UPPER, LOWER, SIGNS[:2])),
)


def pattern_spans(text: Column, pattern: str, kind: str, group: int = 0, least: int = 1) -> Column:
    """Array of (start, rank, kind, end, value) of the matches of pattern whose
    group has at least ``least`` characters.

    Positions count code points, the end is exclusive. Matches are leftmost and
    don't overlap. A match's place follows from the lengths of the texts
    between and of the matches before it.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    parts = F.arrays_zip(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(whole)).alias("before"), whole.alias("match"), values.alias("value"))

    # Starts are gathered in a string, which grows at less cost than an array.
    def place(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["before"])
        return F.struct((start + F.char_length(part["match"])).alias("at"), F.concat(state["starts"], start, F.lit(" ")).alias("starts"))

    def span(start: Column, part: Column) -> Column:
        end = start + F.char_length(part["match"])
        return F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value"))

    def spans(parts: Column) -> Column:
        starts = F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.lit("").alias("starts")), place)["starts"]
        found = F.zip_with(F.split(F.rtrim(starts), " ").cast("array<int>"), parts, span)
        return F.filter(found, lambda s: F.char_length(s["value"]) >= least)

    return F.when(F.size(whole) > 0, _with(parts, spans)).otherwise(F.array().cast(SPANS))


KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<start: int, rank: int, kind: string, end: int, value: string>>"


def _upper_tail(z: Column) -> Column:
    """P(Z > z) of a standard normal Z, to within 0.0002."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), 0.07056 * z * z * z + 1.5976 * z)))


def _chi_squared_tail(x: Column, freedom: Column | int) -> Column:
    """P(X > x) of a chi-squared X, by Wilson and Hilferty's cube root."""
    spread = 2 / (9 * (F.lit(freedom) if isinstance(freedom, int) else freedom))
    size = F.lit(freedom) if isinstance(freedom, int) else freedom
    return _upper_tail((F.pow(x / size, F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread))


def _randomness(token: Column, encoding: Encoding) -> Column:
    """Probability that a random token of the encoding looks no more random."""
    alphabet, n = encoding.alphabet, F.char_length(token).cast("double")
    count = lambda chars: n - F.char_length(F.translate(token, chars, ""))
    zero = F.lit(0.0)
    squares = sum((F.pow(count(c), F.lit(2)) for c in alphabet), zero)
    symbols = _chi_squared_tail(squares * len(alphabet) / n - n, len(alphabet) - 1)
    share = lambda chars: n * len(chars) / len(alphabet)
    classes = _chi_squared_tail(sum((F.pow(count(c) - share(c), F.lit(2)) / share(c) for c in encoding.classes), zero), len(encoding.classes) - 1)
    middle = (len(alphabet) - 1) / 2
    values = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(alphabet), c) - 1 - middle)
    pairs = lambda v: F.zip_with(F.slice(v, F.lit(1), F.size(v) - 1), F.slice(v, F.lit(2), F.size(v) - 1), lambda a, b: a * b)
    variance = (len(alphabet) ** 2 - 1) / 12

    def in_order(products: Column) -> Column:
        turns = F.size(F.filter(products, lambda p: p < 0))
        runs = 2 * _upper_tail(F.abs(turns - (n - 1) / 2) / F.sqrt((n - 1) / 4))
        serial = 2 * _upper_tail(F.abs(F.aggregate(products, zero, lambda a, p: a + p)) / (variance * F.sqrt(n - 1)))
        return F.least(runs, serial)

    return F.least(F.lit(1.0), 4 * F.least(symbols, classes, _with(_with(values, pairs), in_order)))


def random_tokens(spans: Column) -> Column:
    """The spans whose values can't be dismissed as ordinary text."""

    def tested(span: Column) -> Column:
        value, p = span["value"], None
        for encoding in reversed(ENCODINGS):
            own = _randomness(value, encoding)
            p = own if p is None else F.when(value.rlike(encoding.pattern), own).otherwise(p)
        return F.struct(p.alias("p"), (1 / F.char_length(value)).alias("weight"), span.alias("span"))

    def judged(tests: Column) -> Column:
        # Weighted Benjamini-Hochberg: weights average 1 over the tokens.
        mean = F.aggregate(tests, F.lit(0.0), lambda a, t: a + t["weight"]) / F.size(tests)
        ranked = lambda mean: F.array_sort(F.transform(tests, lambda t: F.struct((t["p"] * mean / t["weight"]).alias("p"), t["span"].alias("span"))))
        return _with(_with(mean, ranked), lambda ranked: _with(F.size(ranked), lambda n: dismissed(ranked, n)))

    def dismissed(ranked: Column, n: Column) -> Column:
        last = F.array_max(F.transform(ranked, lambda t, i: F.when(t["p"] <= FALSE_DISMISSALS * (i + 1) / n, i + 1).otherwise(0)))
        return _with(last, lambda last: F.transform(F.slice(ranked, last + 1, n), lambda t: t["span"]))

    some = lambda spans: F.when(F.size(spans) > 0, _with(F.transform(spans, tested), judged)).otherwise(F.array().cast(SPANS))
    return _with(spans, some)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """use of a value that is computed once, however often use names it."""
    return F.transform(F.array(value), use)[0]


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``secrets``, spans found by pattern, and ``random_tokens``, further
    spans found by randomness outside of those. Both are empty for a null or
    empty text and are sorted by start and then kind. They replace columns of
    these names."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = F.concat(
        pattern_spans(text, ASSIGNMENT, "assign", group=2, least=12),
        pattern_spans(text, ACCESS_KEY, "access", least=18),
        pattern_spans(text, HEX_RUN, "hex"),
    )
    found = docs.withColumn("secrets", F.array_sort(base)).withColumn("random_tokens", pattern_spans(text, TOKEN, "random"))
    apart = lambda base: F.filter("random_tokens", lambda t: ~F.exists(base, lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    return found.withColumn("random_tokens", F.array_sort(random_tokens(_with(F.col("secrets"), apart))))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the spans found
    by pattern and the list of all spans as kind:start:end."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet").select("doc_id", "text")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(docs).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(F.col("secrets")), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("secrets", "random_tokens"))).alias("spans"),
    )
