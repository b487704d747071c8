"""Secrets in text, with a random forest that sorts out false findings.

Patterns find long strings with digits, and whatever is assigned to the name of
a credential. Many are not secrets, so a random forest judges each by its length,
its changes between letters and digits, how much of it consists of words the text
uses elsewhere, whether it stands in a path or an address, and the names next to
it. The forest learns from labelled findings.

Everything runs as DataFrame operations and Spark's own machine learning, so no
text leaves the JVM. Only texts that a pattern hits are taken apart.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import shared_root

CANDIDATE = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*[0-9])[A-Za-z0-9_+/-]{16,}={0,2}"
# Fixed forms of keys that large services issue.
ISSUED = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|glpat-[A-Za-z0-9_-]{20}|AIza[A-Za-z0-9_-]{35}|sk_live_[A-Za-z0-9]{24}|xox[abpr]-[A-Za-z0-9-]{20,})$"
# Names count as a whole: between characters that are no letters, or where capitals begin a new word, as in authToken.
_BEGIN, _END = r"(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))", r"(?:(?![A-Za-z])|(?<=[a-z])(?=[A-Z]))"
_CREDENTIAL = r"(?i:password|passwd|passphrase|pwd|secret|token|api.?key|access.?key|secret.?key|credential)"
CREDENTIAL_NAMES = f"{_BEGIN}{_CREDENTIAL}(?i:s?){_END}"
OTHER_NAMES = f"{_BEGIN}(?i:commit|hash|checksum|sha[0-9]*|md5|uuid|card|invoice|order|phone|version){_END}"
# A credential's name may end a longer one (dbpassword); what is assigned to it is quoted, or reaches to the next space.
_NAMED = _CREDENTIAL + r"""[0-9]*[\\"'`\])]*\s*"""
_ASSIGNED = _NAMED + r"(?::=|=>|==?|:)\s*"
_QUOTED = _ASSIGNED + r"""\\*(["'`])([^\r\n]{6,}?)\\*\1"""
# Texts are read in words with the space after them. What is quoted and assigned belongs to one word, whatever its length.
_PIECE = r"\S*?" + _ASSIGNED + r"""\\*(?:"[^"\r\n]{6,}+"|'[^'\r\n]{6,}+'|`[^`\r\n]{6,}+`)\s*|\S+\s*"""
_BARE = _ASSIGNED + r"""([^\s"'`\\]\S{5,}?)(?=[.,;:)\]}>"'`\\]*(?:\s|$))"""
# Names of other values, placeholders and calls, which stand where a secret could.
_REFERENCE = r"^(?:[$%]?[{(]*[A-Za-z_.]+[)}]*%?|<.*|[*.xX]+|[A-Za-z_][A-Za-z0-9_.]*[(\[].*)$"
FEATURES = ("length", "runs", "digits", "capitals", "dictionary", "path", "credential_name", "other_name", "assigned", "reference")
MASK = "<secret>"
SAMPLE_FINDINGS = 20_000


def _share(value: str, characters: str) -> Column:
    return F.length(F.regexp_replace(value, f"[^{characters}]", "")) / F.length(value)


def _parts(value: str | Column) -> Column:
    """The runs of more than three letters in ``value``."""
    return F.filter(F.split(value, "[^A-Za-z]+"), lambda part: F.length(part) > 3)


def _last_place(ordered: str | Column, word: Column) -> Column:
    """The last place in the sorted array ``ordered`` whose entry is not above ``word``, found by halving; -1 if there is none."""
    steps = F.array(*(F.lit(1 << power) for power in reversed(range(31))))
    return F.aggregate(steps, F.lit(-1), lambda place, step: F.when(F.get(ordered, place + step) <= word, place + step).otherwise(place))


def find_candidates(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Strings that may be secrets: ``id_column``, ``word`` (its number in the text), ``value``, and the :data:`FEATURES`.

    Null and empty texts have none. A string that occurs twice is found twice.
    """
    text = F.col(text_column)
    rows = documents.where(text.rlike(CANDIDATE) | text.rlike(_ASSIGNED)).select(
        F.col(id_column).alias("id"), F.regexp_extract_all(text, F.lit(_PIECE), F.lit(0)).alias("pieces"))
    rows = rows.where(F.size("pieces") > 0).withColumn("words", F.transform("pieces", lambda piece: F.rtrim(piece, F.lit(" \t\n\x0b\f\r"))))

    # Each word gives a part once, so a part that occurs twice here is used in two words.
    rows = rows.withColumn("vocabulary", F.sort_array(F.flatten(F.transform("words", lambda word: F.array_distinct(_parts(word))))))

    def before(i: Column) -> Column:
        return F.concat_ws("", F.get("pieces", i - 2), F.get("pieces", i - 1))

    def around(i: Column) -> Column:
        word = F.get("words", i)
        elsewhere = F.filter(F.array_distinct(_parts(word)), lambda part: F.get("vocabulary", _last_place("vocabulary", part) - 1) == part)
        return F.struct(
            i.alias("word"), word.alias("whole"), F.sort_array(elsewhere).alias("elsewhere"),
            before(i).alias("before"), F.get("words", i + 1).alias("after"))

    hits = F.filter(F.sequence(F.lit(0), F.size("words") - 1),
                    lambda i: F.get("words", i).rlike(CANDIDATE) | F.concat(before(i), F.get("words", i)).rlike(_ASSIGNED))
    found = rows.select("id", F.inline(F.transform(hits, around)))
    # The name and the sign of an assignment may be words of their own.
    opening = F.regexp_replace(F.regexp_extract("before", f"{_NAMED}(?::=|=>|==?|:)?\\s*$", 0), r"\s+", "")
    found = found.withColumn("opening", opening).withColumn("near", F.concat("opening", "whole"))
    found = found.withColumn("quoted", F.array_distinct(F.regexp_extract_all("near", F.lit(_QUOTED), F.lit(2)))).withColumn("bare", F.array_distinct(F.regexp_extract_all("near", F.lit(_BARE), F.lit(1))))
    rest = F.aggregate(F.concat("quoted", "bare"), F.col("whole"), lambda left, value: F.replace(left, value, F.lit(" ")))

    def values(column: Column, *, assigned: bool, bare: bool) -> Column:
        return F.transform(column, lambda value: F.struct(value.alias("value"), F.lit(assigned).alias("assigned"), F.lit(bare).alias("bare")))

    every = F.concat(values(F.col("quoted"), assigned=True, bare=False), values(F.col("bare"), assigned=True, bare=True),
                     values(F.regexp_extract_all(rest, F.lit(CANDIDATE), F.lit(0)), assigned=False, bare=False))
    found = found.withColumn("every", every).drop("bare").select("*", F.inline("every"))
    runs = F.regexp_replace(F.regexp_replace(F.regexp_replace("value", "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    known = F.filter(_parts("value"), lambda part: F.get("elsewhere", _last_place("elsewhere", part)) == part)
    ahead = F.concat("before", F.expr("substring_index(whole, value, 1)"))
    names = F.concat_ws(" ", F.concat("before", F.expr("replace(whole, value, ' ')")), "after")
    features = {
        "length": F.length("value"), "runs": F.length(runs), "digits": _share("value", "0-9"), "capitals": _share("value", "A-Z"),
        "dictionary": F.length(F.array_join(known, "")) / F.length("value"), "path": F.length(F.regexp_replace("whole", "[^/@:.]", "")),
        "credential_name": F.col("assigned") | names.rlike(CREDENTIAL_NAMES), "other_name": ahead.rlike(OTHER_NAMES),
        "assigned": F.col("assigned"), "reference": F.col("bare") & (F.col("opening") != "") & F.col("value").rlike(_REFERENCE)}
    return found.select(F.col("id").alias(id_column), "word", "value", *(feature.cast("double").alias(name) for name, feature in features.items()))


def label_findings(findings: DataFrame) -> DataFrame:
    """``findings`` with a ``label`` of 1 or 0 by strict rules.

    1 stands for issued key forms, for what is assigned to a credential's name
    and is no reference, and for mixed strings next to such a name.
    """
    mixed = (F.col("digits") > 0) & (F.col("digits") < 1) & (F.col("path") < 2)
    issued = F.col("value").rlike(ISSUED)
    assigned = (F.col("assigned") == 1) & (F.col("reference") == 0)
    return findings.withColumn("label", (issued | assigned | (mixed & (F.col("credential_name") == 1) & (F.col("other_name") == 0))).cast("double"))


def train_forest(labelled: DataFrame, *, most: int = SAMPLE_FINDINGS, trees: int = 20, seed: int = 5) -> RandomForestClassificationModel | None:
    """A forest from ``labelled`` findings (their features and a ``label`` of 0 or 1), fitted on at most ``most`` of them by hash order.

    Assigned and other findings of either label weigh the same in all, so that rare kinds count.
    Returns None if the findings do not hold both labels, since there is nothing to tell apart.
    """
    sample = labelled.where("label is not null").orderBy(F.xxhash64("value"), "value").limit(most).select(*FEATURES, "label")
    kind = Window.partitionBy("label", "assigned")
    sample = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(sample).select(
        "features", "label", (F.lit(1.0) / F.count("*").over(kind)).alias("weight")).persist()
    try:
        if sample.select("label").distinct().count() < 2:
            return None
        return RandomForestClassifier(numTrees=trees, maxDepth=6, seed=seed, weightCol="weight", featureSubsetStrategy="all").fit(sample)
    finally:
        sample.unpersist()


def judge(findings: DataFrame, forest: RandomForestClassificationModel | None) -> DataFrame:
    """``findings`` with ``score``, the share of trees' votes for a secret, and ``secret``, whether it is over one half.

    Without a forest, findings keep the verdict of the rules in :func:`label_findings`.
    """
    if forest is None:
        return label_findings(findings).withColumn("score", F.col("label")).withColumn("secret", F.col("label") == 1).drop("label")
    judged = forest.transform(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(findings))
    score = vector_to_array("probability")[1]
    return judged.select(*findings.columns, score.alias("score"), (score > 0.5).alias("secret"))


def scan(documents: DataFrame, labelled: DataFrame | None = None, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Findings of all ``documents``, each judged by a forest.

    The forest learns from ``labelled`` findings, such as those that people have
    gone through: columns of :func:`find_candidates` and a ``label`` of 0 or 1.
    Without them, it learns from the findings that the rules label.
    """
    shared_root(documents.sparkSession)
    findings = find_candidates(documents, id_column=id_column, text_column=text_column).checkpoint()
    return judge(findings, train_forest(label_findings(findings) if labelled is None else labelled))


def mask_secrets(documents: DataFrame, findings: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with every found secret in their text replaced by :data:`MASK`. All rows and columns stay."""
    secrets = findings.where("secret").groupBy(F.col(id_column).alias("_found_in")).agg(F.array_sort(F.collect_set("value")).alias("_secrets"))
    joined = documents.join(secrets, documents[id_column] == secrets["_found_in"], "left")
    # Longer strings go first, so that one inside another leaves nothing behind.
    longest = F.array_sort("_secrets", lambda a, b: F.length(b) - F.length(a))
    masked = F.aggregate(longest, F.col(text_column), lambda text, secret: F.replace(text, secret, F.lit(MASK)))
    return joined.withColumn(text_column, F.coalesce(masked, text_column)).select(documents.columns)


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Every string in the documents that may be a secret, with its score; the string itself shows as a checksum."""
    found = scan(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", "word", F.sha2("value", 256).alias("value_sha256"), *FEATURES, "score", "secret")
