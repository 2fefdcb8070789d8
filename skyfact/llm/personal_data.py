"""Finding personal data: patterns, and boosted trees for what they miss.

Strict patterns find e-mail and IP addresses, card and phone numbers. Loose
patterns propose further spans, which may overlap. Boosted trees learn from the
format and the surroundings of the proposals how confirmed personal data differs
from dates, digests and other clear formats. What is neither is added if it looks
as personal as most confirmed spans that the trees have not seen.
Everything runs as Spark SQL expressions and Spark's own tree learner.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfact.llm.common import staged
from skyfact.sources.tables import read_table

# Repetitions are possessive (++): what follows them can't match inside, so they
# match the same without trying shorter ones. A match begins where a run of its
# first characters does, or where the last match ended (\G). Later starts in the
# run would fail alike, and trying them all takes hours on a very long run.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

# Proposals: anything around an @, digits with separators, long opaque strings.
LOOSE = [r"(?:\G|(?<![^\s@]))[^\s@]++@[^\s@]++", r"[+(]?[0-9][0-9\x20().:/-]{5,}[0-9]", r"\b[A-Za-z0-9_-]{24,}"]

# Formats that are clearly something else: dates, times, spans of years, decimal
# numbers, integers too short for a phone number, digests, UUIDs and words.
OTHER_FORMATS = "^(" + "|".join([
    r"[0-9]{4}[-/.][0-9]{1,2}[-/.][0-9]{1,2}( .*)?", r"[0-9]{1,2}[-/.][0-9]{1,2}[-/.]([0-9]{2}|[0-9]{4})( .*)?",
    r"[0-9]{1,2}:[0-9]{2}(:[0-9]{2}.*)?", r"[12][0-9]{3} ?[-/] ?[12][0-9]{3}", r"[0-9]+\.[0-9]+", r"[0-9]{1,8}",
    r"[0-9a-fA-F]{32,}", r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", r"[A-Za-z_-]+",
]) + ")$"
# Grouped like a card number; without a valid check digit it is none.
CARD_FORMAT = r"^(?!00)[0-9](?:[\x20-]?[0-9]){12,18}$"

# The trees are fitted on two thirds of the labelled proposals. The others set
# the threshold, which this share of the confirmed ones must reach.
RECALL = 0.95

SPAN = "struct<start:int,end:int,text:string,before:string,after:string>"


def _matches(text: Column, pattern: str, needs: str | None = None) -> Column:
    """All leftmost non-overlapping matches of ``pattern`` with their position
    in characters and up to 12 characters on either side. Texts that lack the
    character ``needs`` are not searched."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def append(done: Column, at: Column) -> Column:
        start = done["next"] + F.length(gaps_of[at])
        end = start + F.length(found_of[at])
        span = F.struct(
            start.alias("start"), end.alias("end"), found_of[at].alias("text"),
            F.right(gaps_of[at], F.lit(12)).alias("before"), F.left(gaps_of[at + 1], F.lit(12)).alias("after"),
        )
        return F.struct(end.alias("next"), F.array_append(done["spans"], span).alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    both = F.struct(found.alias("found"), gaps.alias("gaps"))

    def spans(cut: Column) -> Column:
        nonlocal found_of, gaps_of
        found_of, gaps_of = cut["found"], cut["gaps"]
        places = F.sequence(F.lit(0), F.size(found_of) - 1)
        start = F.struct(F.lit(0).alias("next"), none.alias("spans"))
        return F.when(F.size(found_of) > 0, F.aggregate(places, start, append, lambda done: done["spans"])).otherwise(none)

    found_of = gaps_of = None
    likely = F.contains(text, F.lit(needs)) if needs else text.rlike(pattern)
    return F.when(likely, F.transform(F.array(both), spans)[0]).otherwise(none)


def _digits(span: Column) -> Column:
    return F.regexp_replace(span["text"], "[^0-9]", "")


def _valid_card(span: Column) -> Column:
    return F.length(_digits(span)).between(13, 19) & F.call_function("luhn_check", _digits(span))


def _valid_ip(span: Column) -> Column:
    part = lambda p: F.length(F.ltrim(p, F.lit("0"))).between(0, 3) & (F.coalesce(F.try_to_number(F.right(p, F.lit(3)), F.lit("999")), F.lit(0)) <= 255)
    return F.forall(F.split(span["text"], r"\."), part)


KINDS = {
    "email": (EMAIL, "@", lambda span: F.lit(True)),
    "ip": (IP, None, _valid_ip),
    "card": (CARD, None, _valid_card),
    "phone": (PHONE, "+", lambda span: F.length(_digits(span)).between(9, 15)),
}

COUNTED = {"digits": "[^0-9]", "letters": "[^A-Za-z]", "capitals": "[^A-Z]", "dots": r"[^.]", "dashes": "[^-]", "spaces": "[^ ]", "brackets": "[^()]", "ats": "[^@]", "colons": "[^:/]"}
CONTEXT = {"letter_before": (r"\p{L}$", "before"), "space_before": (r"\s$", "before"), "assigned": (r"[=:]\s*[\"']?$", "before"), "letter_after": (r"^\p{L}", "after"), "space_after": (r"^(\s|$)", "after")}
FEATURES = ["size", *COUNTED, *CONTEXT]


def _features(span: Column) -> list[Column]:
    return [
        F.length(span["text"]).cast("double").alias("size"),
        *(F.length(F.regexp_replace(span["text"], other, "")).cast("double").alias(name) for name, other in COUNTED.items()),
        *(span[part].rlike(pattern).cast("double").alias(name) for name, (pattern, part) in CONTEXT.items()),
    ]


def _likely(proposals: DataFrame) -> DataFrame | None:
    """Unconfirmed proposals that the trees take for personal data, or None if
    there is nothing to learn from. ``label`` is 1 for what a strict pattern
    confirms, 0 for clearly other formats and missing for all else."""
    sizes = dict(proposals.where("label IS NOT NULL").groupBy("label").count().collect())
    if len(sizes) < 2:
        return None
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(proposals)
    held_out = F.pmod(F.xxhash64("row", "start", F.lit("held out")), F.lit(3)) == 0
    # Both labels weigh the same, whatever a corpus has more of.
    weight = F.when(F.col("label") == 1, sizes[0.0] / sizes[1.0]).otherwise(1.0)
    labelled = assembled.where("label IS NOT NULL").select("features", "label", weight.alias("weight"), held_out.alias("held_out"))
    fitting = labelled.where("NOT held_out")
    if fitting.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=8, maxDepth=4, seed=7, weightCol="weight").fit(fitting)
    chance = vector_to_array("probability")[1]
    lowest = model.transform(labelled.where("held_out AND label = 1")).agg(F.percentile(chance, F.lit(1 - RECALL))).first()[0]
    threshold = 0.5 if lowest is None else max(0.5, lowest - 1e-9)
    return model.transform(assembled.where("label IS NULL")).where(chance >= threshold)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find personal data in every text.

    Returns one row per input row: ``doc_id``; arrays ``email``, ``ip``,
    ``card`` and ``phone`` of the spans that the strict patterns confirm; and
    ``likely``, further spans that the trees select and that overlap none of
    those. Spans have ``start`` and ``end`` in characters, end exclusive.

    A missing text counts as empty. Repeated rows are treated alike, and other
    columns are ignored. Without both confirmed spans and spans of clearly other
    formats to learn from, ``likely`` stays empty.
    """
    text = F.col("text")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"))
    searched = staged(
        rows.select(
            "doc_id",
            "row",
            *(F.filter(_matches(text, pattern, needs), valid).alias(kind) for kind, (pattern, needs, valid) in KINDS.items()),
            F.concat(*(_matches(text, pattern, "@" if "@" in pattern else None) for pattern in LOOSE)).alias("loose"),
        ),
        "personal-data",
    )
    confirmed = F.concat(*KINDS)
    overlapping = F.exists("confirmed", lambda c: (c["start"] < F.col("span.end")) & (c["end"] > F.col("span.start")))
    label = F.when(overlapping, 1.0).when(F.col("span.text").rlike(OTHER_FORMATS), 0.0)
    refused = F.col("span.text").rlike(CARD_FORMAT) & ~_valid_card(F.col("span"))
    proposals = staged(
        searched.select("row", confirmed.alias("confirmed"), F.explode("loose").alias("span")).where(overlapping | ~refused).select(
            "row", "span.start", "span.end", "span.text", label.alias("label"), *_features(F.col("span"))
        ),
        "proposals",
    )
    place = lambda spans: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    found = searched.select("doc_id", "row", *(place(F.col(k)).alias(k) for k in KINDS))
    likely = _likely(proposals)
    if likely is None:
        return found.drop("row").withColumn("likely", F.array().cast("array<struct<start:int,end:int>>"))
    added = likely.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("likely"))
    return found.join(added, "row", "left").drop("row").withColumn(
        "likely", F.coalesce("likely", F.array().cast("array<struct<start:int,end:int>>"))
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers and places of personal data in every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))

    def written(kinds: list[str]) -> Column:
        line = lambda kind: F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))
        return F.array_join(F.concat(*map(line, kinds)), ",")

    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(written(list(KINDS)), 256).alias("base_sha256"),
        written([*KINDS, "likely"]).alias("spans"),
    )
