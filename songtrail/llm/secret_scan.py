"""Secret scanning in DataFrame operations only: known shapes, then sliding-window entropy.

Three patterns find keys by shape.  Other long strings are secrets when some
window of them is close to random for its character class; the entropy of each
next window follows from the last one by the counts of the character that
enters and the one that leaves.  An allow-list keeps ids and placeholders out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songtrail.sources.tables import read_table

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "entropy")

# Strings long enough for a window, from the alphabets that keys are written in.
CANDIDATE = r"[A-Za-z0-9+/_=-]{24,}"
WINDOW = 24
# Letters of one case and digits between separators, as in base32 or base36 keys.
ONE_CASE = r"[a-z0-9]{24,}|[A-Z0-9]{24,}"
# Bits per character from which a window counts as random, by character class.
HEX_BITS, ONE_CASE_BITS, KEY_BITS = 3.0, 3.5, 3.9
# UUIDs, and words and runs that mark an example value, in the part between two slashes.
ALLOWED = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|example|placeholder|dummy|your[_-]|xxxx|0000|abcdefgh|12345678"
)
SPAN = "array<struct<start:int,rank:int,end:int>>"


def _spans(text: Column, pattern: str, rank: int, keep) -> Column:
    """Spans of the pattern's matches that ``keep`` accepts, in code points, end exclusive.

    The text between the matches and the matches themselves alternate, so their
    lengths add up to each position.
    """
    pieces = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.coalesce(F.length(piece["hit"]), F.lit(0))
        span = F.array(F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end")))
        kept = F.when(piece["hit"].isNotNull() & keep(piece["hit"]), F.concat(state["found"], span)).otherwise(state["found"])
        return F.struct(end.alias("at"), kept.alias("found"))

    return F.when(text.rlike(pattern), F.aggregate(pieces, start, step, lambda s: s["found"])).otherwise(F.array().cast(SPAN))


def _weight(count: Column) -> Column:
    return F.when(count > 0, count * F.log2(count)).otherwise(0.0)


def top_entropy(value: Column) -> Column:
    """Highest Shannon entropy, in bits per character, of the string's windows."""
    letters = F.split(value, "")
    count = lambda window, letter: F.size(F.filter(window, lambda c: c == letter)).cast("double")
    first = F.slice(letters, 1, WINDOW)
    total = F.aggregate(F.array_distinct(first), F.lit(0.0), lambda s, c: s + _weight(count(first, c)))

    def step(state: Column, at: Column) -> Column:
        # between the windows that start at ``at - 1`` and at ``at`` lie the shared characters
        shared = F.slice(letters, at, WINDOW - 1)
        leaves, enters = count(shared, F.get(letters, at - 2)), count(shared, F.get(letters, at + WINDOW - 2))
        now = state["total"] - _weight(leaves + 1) + _weight(leaves) + _weight(enters + 1) - _weight(enters)
        return F.struct(now.alias("total"), F.least(state["least"], now).alias("least"))

    more = F.size(letters) - WINDOW + 1
    starts = F.when(more > 1, F.sequence(F.lit(2), more)).otherwise(F.array().cast("array<int>"))
    least = F.aggregate(starts, F.struct(total.alias("total"), total.alias("least")), step, lambda s: s["least"])
    return F.log2(F.lit(float(WINDOW))) - least / WINDOW


def _reaches(value: Column, bits: float) -> Column:
    """Whether a mix of letters and digits has a window of so many bits, or of those of hex digits if it has no others."""
    mixed = (F.length(value) >= WINDOW) & value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    return F.when(mixed, top_entropy(value) >= F.when(value.rlike("^[0-9a-fA-F]+$"), HEX_BITS).otherwise(bits)).otherwise(False)


def is_random(value: Column) -> Column:
    """Strings that are random for their class, as a whole or in a run of one letter case.

    Parts of a path that are on the allow-list are left out first, since a key
    may follow them.  The runs are looked at by themselves, as a name or prefix
    may stand before the key: few symbols give fewer bits, however random their
    order.
    """
    value = F.array_join(F.filter(F.split(value, "/"), lambda part: ~part.rlike(ALLOWED)), "/")
    runs = F.regexp_extract_all(value, F.lit(ONE_CASE), F.lit(0))
    return _reaches(value, KEY_BITS) | F.exists(runs, lambda run: _reaches(run, ONE_CASE_BITS))


def base_spans(text: Column) -> Column:
    """Spans of the three known shapes, by start and then kind."""
    value = lambda hit: F.length(F.regexp_extract(hit, ASSIGN, 2)) >= 6
    always = lambda hit: F.lit(True)
    return F.array_sort(F.concat(_spans(text, ASSIGN, 0, value), _spans(text, ACCESS, 1, always), _spans(text, HEX, 2, always)))


def random_spans(text: Column, known: Column) -> Column:
    """Spans of random strings that touch no known span."""
    apart = lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    return F.filter(_spans(text, CANDIDATE, 3, is_random), apart)


def scan(docs: DataFrame) -> DataFrame:
    """Adds ``base`` and ``spans``: the known shapes, and those with the random strings, in order.

    Each span has start, rank (place in KINDS) and end.  Null texts count as
    empty and have none; columns of these two names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.withColumn("base", base_spans(text))
    return found.withColumn("spans", F.array_sort(F.concat("base", random_spans(text, F.col("base")))))


def described(spans: str) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    one = lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, one), ",")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        fresh = F.concat(state["out"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(mark))
        out = F.when(span["start"] < state["at"], state["out"]).otherwise(fresh)
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    whole = F.aggregate(spans, begin, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def scan_documents(spark, root: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the known shapes, and all spans."""
    count = lambda rank: F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("bigint")
    return scan(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(described("base"), 256).alias("base_sha256"),
        described("spans").alias("spans"),
    )
