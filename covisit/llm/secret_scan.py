r"""Find and mask secrets in texts, with a random forest that removes false positives.

Candidates are runs of 16 or more characters of ``[A-Za-z0-9+/_-]`` with a digit, and
all values that are assigned to the name of a credential, whatever their length and characters.
In ``name=value`` only the value is one; ``=`` belongs to it as padding at its end. Most
are no secrets: card and order numbers, file names, ids. A random forest
judges each by its length, its transitions between kinds of characters, the
share of it that consists of words of the same text (dictionary coverage), the
path or address it stands in, and the neighbouring words.

The forest learns from labelled findings. Where a caller has none,
:func:`label_findings` labels the texts' own candidates: true is a value that is assigned
to the name of a credential and has mixed characters, is quoted or directly follows ``=``. Every other finding is
learned without its neighbours, so that the forest also knows a secret that stands alone by its characters.

All work is done by DataFrame functions and MLlib. A text's candidates are
found in its own row and no text is joined with another. Null texts have no findings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covisit.sources import fs

#: A long run that is not itself the name in ``name=value``.
VALUE = r"[A-Za-z0-9+/_-]{16,}+(?!=[\"'`]?[A-Za-z0-9+/_-])={0,2}"
#: Names under which programs and people keep credentials.
CREDENTIAL = (r"(?i)(token|secret|passw(or)?d|passphrase|pwd|api[_-]?key|access[_-]?key|private[_-]?key"
              r"|credential|bearer|authorization|auth)")
#: Names of identifiers that look random but are public.
IDENTIFIER = r"(?i)(commit|sha-?\d*|md5|checksum|digest|uuid|guid|isbn|order|invoice|card|phone|revision|etag)"
#: The name of a credential and what leads from it to its value.
LEAD = (CREDENTIAL + r"(s|[_-]\w+|\d+)?[\"'`\]]*[ \t]{0,3}(:=|=>|:|=(?!=))[ \t]{0,3}")
ASSIGNED = LEAD + r"""("[^"\n]+"|'[^'\n]+'|`[^`\n]+`|[^\s"'`,;&<>]+)"""
MASK = "<secret>"
FEATURES = ("length", "digits", "uppers", "transitions", "variety", "coverage", "path_parts", "address",
            "credential", "identifier", "assigned", "quoted", "named")


def candidates(docs: DataFrame, *carried: str) -> DataFrame:
    """``carried`` columns with each candidate's ``value``, its ``word``, the words ``before`` and ``after``,
    the ``lead`` from a credential's name to a value that is no long run, and ``coverage``."""
    # The pattern without look-around is a cheap first filter: most texts have no candidate.
    likely = docs.where(F.col("text").rlike(r"[A-Za-z0-9+/_-]{16}") | F.col("text").rlike(ASSIGNED)).withColumn(
        "words", F.split("text", r"[\s|]+"))

    def word(i: Column, step: int) -> Column:
        return F.coalesce(F.get("words", i + step), F.lit(""))

    def has_value(w: Column) -> Column:
        return F.length(w).__ge__(16) & w.rlike(rf"(?=[A-Za-z+/_=-]*[0-9]){VALUE}")

    found = F.filter(F.transform("words", lambda w, i: F.when(has_value(w), i)), lambda i: i.isNotNull())
    around = F.transform(found, lambda i: F.struct(
        word(i, 0).alias("word"), F.concat_ws(" ", word(i, -3), word(i, -2), word(i, -1)).alias("before"),
        word(i, 1).alias("after"), F.lit("").alias("lead")))
    assigned = F.transform(F.array_distinct(F.regexp_extract_all("text", F.lit(ASSIGNED), F.lit(0))), _assigned)
    rows = likely.select(*carried, F.lower("text").alias("whole"), F.explode(F.concat(around, assigned)).alias("c")).select(
        *carried, "whole", "c.*")
    runs = F.filter(F.regexp_extract_all("word", F.lit(f"({VALUE})")), lambda v: v.rlike("[0-9]"))
    whole_run = F.col("word").rlike(rf"^[\"'`]?{VALUE}\W*$") & F.col("word").rlike("[0-9]")
    named = F.when(~whole_run, F.array(F.regexp_replace("word", "^[\"'`]|[\"'`]$", "")))
    rows = rows.withColumn("value", F.explode(F.when(F.col("lead") == "", runs).otherwise(named)))
    parts = F.regexp_extract_all(F.lower("value"), F.lit("([a-z]{4,})"))
    known = F.filter(parts, lambda p: F.regexp_like("whole", F.concat(
        F.lit(r"(^|[\s_.,-])"), p, F.lit(r"($|[\s_.,-])"))))
    return rows.withColumn("coverage", F.length(F.array_join(known, "")) / F.length("value")).drop("whole")


def _assigned(match: Column) -> Column:
    """A match of :data:`ASSIGNED` as a candidate."""
    lead = F.regexp_extract(match, LEAD, 0)
    word = F.substring(match, F.length(lead) + 1, F.length(match))
    return F.struct(word.alias("word"), lead.alias("before"), F.lit("").alias("after"),
                    F.concat(lead, F.regexp_extract(word, "^[\"'`]?", 0)).alias("lead"))


def with_features(found: DataFrame) -> DataFrame:
    """Add the numbers :data:`FEATURES` that the forest reads."""
    size, near = F.length("value"), F.concat_ws(" ", "before", "word")
    outside = F.when(F.col("lead") == "", F.replace(near, F.col("value"), F.lit(" "))).otherwise(F.col("lead"))

    def count(pattern: str) -> Column:
        return F.regexp_count("value", F.lit(pattern))

    changes = count("[a-z](?=[0-9A-Z])") + count("[A-Z](?=[0-9a-z])") + count("[0-9](?=[A-Za-z])")
    return found.withColumns({
        "length": size.cast("double"), "digits": count("[0-9]") / size, "uppers": count("[A-Z]") / size,
        "transitions": changes / size,
        "variety": F.size(F.array_distinct(F.split("value", ""))) / F.least(size, F.lit(32)),
        "path_parts": F.regexp_count("word", F.lit(r"[/\\]")).cast("double"),
        "address": F.col("word").rlike(r"://|@|^www\.|^[/~.]").cast("double"),
        "credential": outside.rlike(CREDENTIAL).cast("double"),
        "identifier": outside.rlike(IDENTIFIER).cast("double"),
        "assigned": outside.rlike(r"[=:]\W*$").cast("double"), "quoted": F.col("word").rlike("[\"'`]").cast("double"),
        "named": (F.col("lead").rlike("=$|[\"'`]$") & ~F.col("value").rlike(r"[({$]|://")).cast("double")})


def label_findings(found: DataFrame) -> DataFrame:
    """Add ``is_secret`` by rule, for callers without reviewed findings."""
    mixed = (F.col("address") == 0) & (F.col("transitions") > 0.1) & (F.col("digits") > 0)
    return found.withColumn("is_secret", (
        (F.col("credential") == 1) & (F.col("assigned") == 1) & (mixed | (F.col("named") == 1))
        & (F.col("coverage") < 0.5)).cast("double"))


def train_forest(labelled: DataFrame, sample: int = 20_000, trees: int = 30) -> PipelineModel | None:
    """A forest from at most ``sample`` findings with :data:`FEATURES` and ``is_secret``; none if all labels are equal."""
    rows = labelled.select(*FEATURES, "is_secret", F.xxhash64("value", "before").alias("order"))
    rows = fs.materialize(rows.orderBy("order", *FEATURES).limit(sample), "findings")
    if rows.select("is_secret").distinct().count() < 2:
        return None
    alone = {name: F.when(F.col("order") % 2 == 0, F.col(name)).otherwise(0.0)
             for name in ("credential", "identifier", "assigned", "quoted", "named")}
    forest = RandomForestClassifier(featuresCol="features", labelCol="is_secret", numTrees=trees, maxDepth=6, seed=1)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return Pipeline(stages=[assembler, forest]).fit(rows.withColumns(alone))


def scan(docs: DataFrame, *carried: str, labelled: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """Every candidate of every text with ``carried`` columns, ``value``, ``score`` and ``is_secret``."""
    found = fs.materialize(with_features(candidates(docs, *carried)), "candidates")
    forest = train_forest(label_findings(found) if labelled is None else labelled)
    if forest is None:
        scored = label_findings(found).withColumn("score", F.col("is_secret"))
    else:
        scored = forest.transform(found).withColumn("score", vector_to_array("probability")[1])
    return scored.withColumn("is_secret", F.col("score") >= threshold).select(
        *carried, "before", "lead", "value", "score", "is_secret")


def secret_report(docs: DataFrame, **settings) -> DataFrame:
    """Per candidate: ``doc_id``, the first four characters, ``length``, a ``fingerprint``, ``score`` and ``is_secret``."""
    return scan(docs, "doc_id", **settings).select(
        "doc_id", F.substring("value", 1, 4).alias("starts_with"), F.length("value").alias("length"),
        F.sha2("value", 256).alias("fingerprint"), "score", "is_secret")


def mask_secrets(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``<secret>``; ``n_chars``, if there, follows."""
    keyed = docs.select(F.struct("*").alias("row"), "text", F.xxhash64("text").alias("text_key"))
    secrets = scan(keyed, "text_key", **settings).where("is_secret").groupBy("text_key").agg(
        F.sort_array(F.collect_set(F.struct(F.length("value").alias("n"), "lead", "value")), asc=False).alias("secrets"))
    masked = F.aggregate("secrets", F.col("text"), lambda text, s: F.replace(
        text, F.concat(s["lead"], s["value"]), F.concat(s["lead"], F.lit(MASK))))
    changed = keyed.join(secrets, "text_key", "left").withColumn(
        "text", F.when(F.col("secrets").isNull(), F.col("text")).otherwise(masked))
    size = F.when(F.col("secrets").isNull(), F.col("row.n_chars")).otherwise(F.length("text")) \
        if "n_chars" in docs.columns else None
    return changed.select(*(
        F.col("text") if c == "text" else size.cast(docs.schema[c].dataType).alias(c) if c == "n_chars"
        else F.col("row")[c].alias(c) for c in docs.columns))
