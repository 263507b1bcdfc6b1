"""Personal data in text: spans found by format rules and by boosted trees over wider candidates."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobilake.session import shared_dir

KINDS = ["email", "ip", "card", "phone"]
# Possessive forms match the same spans as greedy ones here and need no stack on long texts.
# A match can only begin where its first run of characters does, or where the last match ended, so a long run is read once.
_NAME = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
RULES = {
    "email": _NAME + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WIDE = {
    "wide_email": _NAME + r"\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?(?:\(dot\)|\[dot\])\x20?)[A-Za-z0-9-]++)++",
    "wide_number": r"\(?[0-9][\x20()./0-9-]{5,}[0-9]",
}
NEEDS = {"email": "@", "phone": r"\+[0-9]", "wide_email": r"@|\(at\)|\[at\]"}
FEATURES = ["digits", "groups", "longest", "size", "dots", "hyphens", "spaces", "brackets", "marks", "luhn", "octets", "joined_left", "joined_right", "hint", "named", "handle"]
# dates, times, years, prices, decimals and versions, numbers with too many digits, and handles or prices after an at sign
CLEARLY_OTHER = (
    r"^(?:[0-9]{4}[-/.][0-9]{1,2}[-/.][0-9]{1,2}(?:[^0-9].*)?|[0-9]{1,2}[-/.][0-9]{1,2}[-/.](?:[0-9]{2}|[0-9]{4})|(?:1[0-9]|20)[0-9]{2}[\x20/-]+(?:1[0-9]|20)[0-9]{2}"
    r"|[0-9]+\.[0-9]+|[0-9]{1,3}(?:\.[0-9]{3})*+\.[0-9]{2}|[0-9]{1,2}(?:\.[0-9]{1,2})++|(?:[^0-9]*+[0-9]){20}.*|.*[^\x20]\x20@[^\x20].*|.*@.*\.[0-9]+)$"
)
_SMALL_IP = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"


def _luhn(digits: Column) -> Column:
    """Whether the Luhn sum of a text of digits is a multiple of ten."""
    def value(c, i):
        twice = 2 * c.cast("int")
        return F.when(i % 2 == 1, F.when(twice > 9, twice - 9).otherwise(twice)).otherwise(c.cast("int"))

    places = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(c == "", 0).otherwise(value(c, i)))
    return F.aggregate(places, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(rule: Column, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    return (
        F.when(rule == "ip", found.rlike(rf"^{_SMALL_IP}(?:\.{_SMALL_IP}){{3}}$"))
        .when(rule == "card", F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False))
        .when(rule == "phone", F.length(digits).between(9, 15))
        .otherwise(rule == "email")
    )


def candidates(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Matches of every rule and wide generator with their place in the text, and one row without a match per document."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), text.alias("text"))
    patterns = RULES | WIDE
    worth = {k: F.col("text").rlike(NEEDS.get(k, "[0-9]")) for k in patterns}
    # a text without the mark a pattern needs is not split
    parts = rows.select("row", "id", *(
        F.when(worth[k], F.struct(F.split("text", F.lit(p), -1).alias("between"), F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias("found"))).alias(k)
        for k, p in patterns.items()
    ))

    def listed(k: str) -> Column:
        between = F.col(f"{k}.between")
        return F.transform(F.coalesce(F.col(f"{k}.found"), F.array().cast("array<string>")), lambda m, i: F.struct(
            F.lit(k).alias("rule"), i.alias("nth"), m.alias("found"), F.length(F.get(between, i)).alias("gap"),
            F.right(F.get(between, i), F.lit(12)).alias("before"), F.left(F.get(between, i + 1), F.lit(1)).alias("after"),
        ))

    blank = F.array(F.struct(*(F.lit(None).cast(t).alias(n) for n, t in [
        ("rule", "string"), ("nth", "int"), ("found", "string"), ("gap", "int"), ("before", "string"), ("after", "string")])))
    flat = parts.select("row", "id", F.explode(F.concat(blank, *(listed(k) for k in patterns))).alias("m")).select("row", "id", "m.*")
    so_far = Window.partitionBy("row", "rule").orderBy("nth")
    end = F.sum(F.col("gap") + F.length("found")).over(so_far)
    return flat.withColumn("end", end).withColumn("start", F.col("end") - F.length("found")).withColumn("valid", _valid(F.col("rule"), F.col("found"))).drop("nth", "gap")


def _with_features(wide: DataFrame) -> DataFrame:
    found, digits = F.col("found"), F.regexp_replace("found", "[^0-9]", "")
    count = lambda pattern: F.length(F.regexp_replace(found, pattern, "")).cast("double")
    groups = F.filter(F.split(found, "[^0-9]+"), lambda x: x != "")
    yes = lambda c: F.coalesce(c, F.lit(False)).cast("double")
    return wide.select(
        "*", F.length(digits).cast("double").alias("digits"), F.size(groups).cast("double").alias("groups"),
        F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)).cast("double").alias("longest"),
        F.length(found).cast("double").alias("size"), count(r"[^.]").alias("dots"), count("[^-]").alias("hyphens"),
        count("[^ ]").alias("spaces"), count(r"[^(\[]").alias("brackets"), count("[^@]").alias("marks"),
        yes(F.when(F.length(digits).between(12, 19), _luhn(digits))).alias("luhn"),
        yes(found.rlike(rf"^{_SMALL_IP}(?:\.{_SMALL_IP}){{3}}$")).alias("octets"),
        yes(F.col("before").rlike(r"[\p{L}0-9_=\"]$")).alias("joined_left"), yes(F.col("after").rlike(r"^[\p{L}0-9_\"]")).alias("joined_right"),
        yes(F.lower("before").rlike(r"tel|phone|fon|mail|call|card|\bip\b|contact")).alias("hint"),
        yes(found.rlike("[A-Za-z]{2,}$")).alias("named"), yes(found.rlike(r"[^\x20]\x20@[^\x20]")).alias("handle"),
    ).withColumn("place", F.when(F.col("rule") == "wide_email", 0).when((F.col("groups") == 4) & (F.col("dots") == 3) & (F.col("longest") <= 3), 1)
                 .when(F.col("luhn") == 1, 2).otherwise(3))


def _rewritten(sure: DataFrame) -> DataFrame:
    """Examples in the place of confirmed spans: the same data in wider forms (label 1), and other text of similar looks (label 0)."""
    found, digits = F.col("found"), F.regexp_replace("found", "[^0-9]", "")
    name, host = F.substring_index(found, "@", 1), F.substring_index(found, "@", -1)
    last = F.right(digits, F.lit(1))
    forms = {
        "email": [
            (F.concat(name, F.lit(" (at) "), F.replace(host, F.lit("."), F.lit(" (dot) "))), 1), (F.concat(name, F.lit("[at]"), F.replace(host, F.lit("."), F.lit("[dot]"))), 1),
            (F.concat(name, F.lit("(at)"), host), 1), (F.concat(name, F.lit(" @ "), host), 1),
            (F.concat(name, F.lit(" @"), host), 0), (F.concat(F.length(name), F.lit(" @ "), F.length(host), F.lit(".50")), 0),
        ],
        "phone": [
            (F.regexp_replace(found, r"^\+(?:[0-9]{1,3}(?=[\x20(-])[\x20-]*)?", ""), 1),
            (F.concat(F.lit("20"), F.right(digits, F.lit(2)), F.lit("-07-1"), last), 0), (F.concat(last, F.lit("."), F.right(digits, F.lit(3)), F.lit(".00")), 0),
            (F.concat(last, F.lit(".10."), last, F.lit(".12.3")), 0),
        ],
        "card": [
            (F.regexp_replace(digits, "([0-9]{4})(?=[0-9])", "$1."), 1),
            (F.concat(F.regexp_replace(digits, "[0-9]$", ""), F.translate(last, "0123456789", "1234567890")), 0),
        ],
    }
    made = F.explode(F.coalesce(*(
        F.when(F.col("rule") == rule, F.array(*(F.struct(form.alias("found"), F.lit(float(label)).alias("label")) for form, label in own))) for rule, own in forms.items()
    )))
    wide = F.when(F.col("rule") == "email", "wide_email").otherwise("wide_number")
    return sure.where(F.col("rule").isin(list(forms))).withColumn("made", made).select(
        *(wide.alias(c) if c == "rule" else F.col("made.found").alias(c) if c == "found" else c for c in sure.columns), F.col("made.label").alias("label"))


def find_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", full_weight: int = 20_000, precision: float = 0.98,
) -> DataFrame:
    """Spans of e-mail addresses, IP addresses, payment cards and phone numbers.

    Rules find exact formats and always count.  Wider generators propose further,
    overlapping spans, such as numbers without country code and addresses with "(at)".  Gradient-boosted trees learn from format and
    context: confirmed spans, also rewritten into the wider forms, against dates, prices,
    versions and the like.  They add the proposals above a threshold, set for each kind, at which held-out examples reach
    ``precision``.  All examples teach and test; those of common kinds weigh less each, so that no kind and label
    together outweighs its equal share of ``full_weight`` examples.

    One row per document: ``row``, ``id`` and ``spans``, an array of ``start``, ``place`` (of the kind
    in ``KINDS``), ``end`` (code points, end exclusive) and ``rule``
    (false for added spans), in that order.  A null text has none.
    """
    shared_dir(docs.sparkSession)
    found = candidates(docs, id_col, text_col).checkpoint()
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("rule")).cast("int") - 1
    exact = found.where(F.col("valid") & F.col("rule").isin(KINDS))
    sure = exact.select("row", "id", "start", place.alias("place"), "end", F.lit(True).alias("rule"))
    # how far the exact spans that begin before a proposal's end reach: one sorted pass for each document
    key = F.when(F.col("rule").isin(KINDS), F.col("start")).otherwise(F.col("end"))
    before = Window.partitionBy("row").orderBy("key").rangeBetween(Window.unboundedPreceding, -1)
    reach = F.max(F.when(F.col("valid") & F.col("rule").isin(KINDS), F.col("end"))).over(before)
    wide = found.where("rule IS NOT NULL").withColumn("key", key).withColumn("reach", reach).where(F.col("rule").isin(list(WIDE)))
    # a proposal without an exact span has no label unless it is clearly something else
    label = F.when(F.col("reach") > F.col("start"), 1.0).when(F.col("found").rlike(CLEARLY_OTHER), 0.0)
    proposals = _with_features(wide.select(*found.columns, label.alias("label")).union(_rewritten(exact))).checkpoint()
    added = _select(proposals, full_weight, precision)
    spans = sure if added is None else sure.union(added)
    every = found.where(F.col("rule").isNull()).select("row", "id", *(F.lit(None).cast(t).alias(n) for n, t in [("start", "long"), ("place", "int"), ("end", "long"), ("rule", "boolean")]))
    span = F.when(F.col("start").isNotNull(), F.struct("start", "place", "end", "rule"))
    return every.union(spans).groupBy("row", "id").agg(F.array_sort(F.collect_list(span)).alias("spans"))


def _select(proposals: DataFrame, full_weight: int, precision: float) -> DataFrame | None:
    """Proposals without a label that the trees accept."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    # examples that look alike to the trees become one with their number as weight
    held = F.xxhash64("found", "before", "row") % 2 != 0
    alike = proposals.where(F.col("label").isNotNull()).groupBy("place", "label", held.alias("held"), *FEATURES).agg(F.count("*").alias("n")).checkpoint()
    sizes = alike.groupBy("place", "label").agg(F.sum("n").alias("count")).collect()
    if len({r["label"] for r in sizes}) < 2:
        return None
    share = F.coalesce(*(
        F.when((F.col("place") == r["place"]) & (F.col("label") == r["label"]), min(1.0, full_weight / len(sizes) / r["count"])) for r in sizes))
    examples = assembler.transform(alike.withColumn("weight", F.col("n") * share))
    learn, test = examples.where(~F.col("held")), examples.where("held")
    if learn.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=12, maxDepth=4, seed=5, weightCol="weight").fit(learn)
    chance = vector_to_array("probability")[1]
    scores = model.transform(test).select("place", F.round(chance, 3).alias("chance"), "label", "weight")
    # at most a thousand different chances of each kind after rounding
    levels = scores.groupBy("place", "chance").agg(F.sum("weight").alias("n"), F.sum(F.col("label") * F.col("weight")).alias("right")).orderBy(F.desc("chance")).collect()
    thresholds = {}
    for place in range(len(KINDS)):
        n, right = 0, 0
        for level in (x for x in levels if x["place"] == place):
            n, right = n + level["n"], right + level["right"]
            if right >= precision * n:
                thresholds[place] = max(level["chance"], 0.5)
    if not thresholds:
        return None
    least = F.coalesce(*(F.when(F.col("place") == k, x) for k, x in thresholds.items()))
    return model.transform(assembler.transform(proposals.where("label IS NULL"))).where(F.round(chance, 3) >= least).select(
        "row", "id", "start", "place", "end", F.lit(False).alias("rule")
    )


def redact(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """Replace every span of personal data by its kind in brackets; overlapping spans become one.

    All rows and columns stay, whatever their ids.
    """
    shared_dir(docs.sparkSession)
    rows = docs.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    found = find_personal_data(rows, "_row", text_col, **options).where(F.size("spans") > 0)
    # spans that begin inside an earlier one extend it
    merged = F.aggregate("spans", F.array().cast("array<struct<start:bigint,end:bigint,place:int>>"), lambda done, s: F.when(
        (F.size(done) > 0) & (s["start"] < F.element_at(F.when(F.size(done) > 0, done), -1)["end"]),
        F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(F.struct(
            F.element_at(F.when(F.size(done) > 0, done), -1)["start"].alias("start"),
            F.greatest(F.element_at(F.when(F.size(done) > 0, done), -1)["end"], s["end"]).alias("end"),
            F.element_at(F.when(F.size(done) > 0, done), -1)["place"].alias("place")))),
    ).otherwise(F.concat(done, F.array(F.struct(s["start"].alias("start"), s["end"].alias("end"), s["place"].alias("place"))))))
    cuts = found.select(F.col("id").alias("_id"), merged.alias("_cuts"))
    joined = rows.join(cuts, F.col("_row") == F.col("_id"), "left")
    text, cut = F.col(text_col), F.col("_cuts")
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))
    pieces = F.transform(cut, lambda s, i: F.concat(
        F.substring(text, F.coalesce(F.get(cut, i - 1)["end"], F.lit(0)).cast("int") + 1, (s["start"] - F.coalesce(F.get(cut, i - 1)["end"], F.lit(0))).cast("int")),
        F.get(names, s["place"])))
    clean = F.concat(F.array_join(pieces, ""), F.substring(text, F.element_at(cut, -1)["end"].cast("int") + 1, F.length(text)))
    return joined.select(*(F.when(cut.isNull(), text).otherwise(clean).alias(c) if c == text_col else F.col(c) for c in docs.columns))
