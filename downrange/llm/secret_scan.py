"""Scan text for credentials, using a random forest to filter out false positives.

A broad regex extracts candidate secrets, most of which are hashes, identifiers, paths and
placeholders. A random forest trained on labelled findings classifies them by length, character
class transitions, dictionary word coverage, document path and surrounding words. Everything runs
in the JVM.
"""

from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    explode,
    explode_outer,
    greatest,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    substring,
    transform,
    xxhash64,
)

from downrange.llm.frames import row_key, stored
from downrange.operators.joins import join_lookup
from downrange.session import new_workspace

CONTEXT_CHARS = 48

_KEY_BLOCK = (
    r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----[\w+/=\s]++(?:-----END [A-Z ]{0,40}-----)?"
)
_URL_PASSWORD = r"(?<=:)[^\s:@/\"']{4,}+(?=@[\w.-]++[:/])"
_ASSIGNED_VALUE = r"(?<=[:=][ \t]{0,2}[\"']?)(?!//)[^\s\"',;&]{6,}+"
_LONG_TOKEN = (
    r"(?=[\w+/-]{16})(?![A-Z]?[a-z]++(?![\w+/-]))[\w+/-]++(?:\.[\w-]{8,}+){0,4}+={0,2}"
)
CANDIDATE = (
    rf"(?<![\w+/-])(?:{_KEY_BLOCK}|{_URL_PASSWORD}|{_ASSIGNED_VALUE}|{_LONG_TOKEN})"
)

# Words common in placeholders and source code, which a prose corpus may lack.
PROGRAM_WORDS = """
    access account admin api auth change changeme client config default dummy enter env environ
    example false get here hidden insert key local manager name none null optional password path
    placeholder private redacted replace request required sample secret service settings string
    test todo token true undefined user value your
""".split()

# Patterns for features derived from a candidate's surrounding words and document path.
_CONTEXT_PATTERNS = {
    "credential": r"passw|pwd|secret|token|(api|access|private).?key|credential|bearer|auth",
    "digest": r"sha\d|md5|checksum|digest|commit|hash|etag|uuid|revision|integrity|\bid\b|_id\b",
    "example": r"example|sample|dummy|placeholder|fake|e\.g\.",
}
_PATH_PATTERNS = {
    "test": r"test|spec|example|sample|fixture|mock|docs?/|readme",
    "settings": r"\.env|config|settings|credential|secret|deploy|\.ya?ml|\.ini|\.pem",
    "generated": r"lock|\.sum|\.min\.|vendor|\.svg|\.log",
}

# Published prefixes of common key types.
_KNOWN_SECRET_PREFIX = r"^(AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|eyJ|-----B)"
_WORD = r"[A-Z]?[a-z]{3,}+|[A-Z]{3,}+(?![a-z])"
_CHAR_CLASSES = {"lower": "a-z", "upper": "A-Z", "digit": "0-9", "other": "^a-zA-Z0-9"}


@dataclass(frozen=True)
class SecretModel:
    """A trained random forest and the dictionary used to compute its features."""

    forest: RandomForestClassificationModel
    dictionary: DataFrame


def build_corpus_dictionary(docs: DataFrame, *, min_documents: int = 3) -> DataFrame:
    """Return a `word` column with `PROGRAM_WORDS` and frequent standalone words of 3+ letters."""
    words = regexp_extract_all("text", lit(r"(?<!\S)[A-Za-z][a-z]{2,}+(?![^\s.,])"), 0)
    doc_words = docs.select(explode_outer(array_distinct(words)).alias("word"))
    counts = doc_words.groupBy(lower("word").alias("word")).count()
    common = counts.where(col("count") >= min_documents).select("word").dropna()
    built_in = docs.sparkSession.range(1).select(explode(lit(PROGRAM_WORDS)))
    return stored(common.where(~col("word").isin(PROGRAM_WORDS)).union(built_in))


def find_candidates(docs: DataFrame, *, path: str = "source") -> DataFrame:
    """Extract every substring that might be a secret.

    Returns `doc_id`, `path`, the zero-based character offset `start`, the `value`, and up to
    `CONTEXT_CHARS` characters `before` and `after` it, truncated at adjacent candidates.
    """
    values = regexp_extract_all("text", lit(CANDIDATE), 0)
    gaps = transform(
        split("text", CANDIDATE),
        lambda gap: struct(
            F.length(gap).alias("length"),
            substring(gap, 1, CONTEXT_CHARS).alias("head"),
            substring(gap, -CONTEXT_CHARS, CONTEXT_CHARS).alias("tail"),
        ),
    )
    split_docs = docs.where(col("text").rlike(CANDIDATE)).select(
        row_key().alias("key"),
        docs[path].cast("string").alias("path"),
        values.alias("value"),
        gaps.alias("gap"),
    )
    exploded = split_docs.withColumn("next", F.slice("gap", 2, size("value"))).select(
        "key",
        "path",
        posexplode(arrays_zip("value", "gap", "next")).alias("nth", "found"),
    )
    candidates = (
        exploded.select("key", "path", "nth", "found.*")
        .dropna(subset="value")
        .distinct()
    )
    running_window = Window.partitionBy("key", "path").orderBy("nth")
    stop = F.sum(col("gap.length") + F.length("value")).over(running_window)
    return candidates.select(
        "key.doc_id",
        "path",
        (stop - F.length("value")).alias("start"),
        "value",
        col("gap.tail").alias("before"),
        col("next.head").alias("after"),
    )


def train_secret_model(
    findings: DataFrame,
    dictionary: DataFrame,
    *,
    max_findings: int = 100_000,
    num_trees: int = 40,
    max_depth: int = 10,
    seed: int = 0,
) -> SecretModel:
    """Fit a random forest on findings with `value`, `before`, `after`, `path` and `is_secret`.

    Findings with a null value or `is_secret` label are dropped, and the rest are deduplicated. Both
    classes must be present. Inputs larger than `max_findings` are sampled to that size by hash.
    """
    columns = ["value", "before", "after", "path", "is_secret"]
    valid_findings = (
        findings.select(*columns).dropna(subset=["value", "is_secret"]).distinct()
    )
    sample = valid_findings.orderBy(xxhash64(lit(seed), *columns)).limit(max_findings)
    label = col("is_secret").cast("boolean").cast("double").alias("label")
    features_df = stored(with_features(sample, dictionary).select("features", label))
    if features_df.select("label").distinct().count() < 2:
        raise ValueError("the findings must include both secrets and false alarms")
    # Bootstrap sampling depends on partitioning and row order, so fix both for a reproducible fit.
    train_df = features_df.repartition(4, "features").sortWithinPartitions(
        "features", "label"
    )
    # Most features describe the value. With the default sqrt subset, few splits would see the path.
    classifier = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="onethird",
        seed=seed,
    )
    forest = classifier.fit(
        train_df.withColumn("features", array_to_vector("features"))
    )
    # Save and reload: a newly fitted model references the session, which isn't always serializable.
    model_dir = new_workspace(findings.sparkSession)
    forest.save(model_dir)
    return SecretModel(RandomForestClassificationModel.load(model_dir), dictionary)


def scan_secrets(
    docs: DataFrame, model: SecretModel, *, path: str = "source", threshold: float = 0.5
) -> DataFrame:
    """Find the candidate secrets whose model `score` is at least `threshold`.

    Returns `doc_id`, `path`, `start` and `length` in characters, the `value` and its `score`.
    Null and empty texts yield no findings, a null path is scored as empty, and null ids are kept.
    Rows with the same id, path and text are reported once. Empty input gives an empty result.
    """
    features_df = with_features(
        stored(find_candidates(docs, path=path)), model.dictionary
    )
    scored = model.forest.transform(
        features_df.withColumn("features", array_to_vector("features"))
    )
    return scored.select(
        "doc_id",
        "path",
        "start",
        F.length("value").cast("long").alias("length"),
        "value",
        F.round(vector_to_array("probability")[1], 4).alias("score"),
    ).where(col("score") >= threshold)


def with_features(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add a `features` array computed from `value`, `before`, `after` and `path`."""
    parts = explode(regexp_extract_all("value", lit(_WORD), 0)).alias("part")
    words = findings.select("value").distinct().select("value", parts)
    known_words = words.withColumn("word", lower("part")).join(
        dictionary, "word", "left_semi"
    )
    coverage = known_words.groupBy("value").agg(
        F.sum(F.length("word")).alias("covered")
    )
    features = [
        feature.cast("double") for feature in (*_value_features(), *_context_features())
    ]
    joined = join_lookup(findings, coverage, ["value"], "left")
    return joined.withColumn("features", array(*features)).drop("covered")


def _value_features() -> list[Column]:
    value = col("value")
    length = greatest(F.length(value), lit(1))

    def match_ratio(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    char_classes = _CHAR_CLASSES.values()
    return [
        length,
        coalesce("covered", lit(0)) / length,
        *(
            match_ratio(f"[{left}](?=[{right}])")
            for left in char_classes
            for right in char_classes
        ),
        match_ratio("|".join(f"[{char_class}]++" for char_class in char_classes)),
        match_ratio("[0-9]"),
        match_ratio("[0-9a-fA-F]"),
        match_ratio(r"(.)(?=\1)"),
        match_ratio(r"[/.]"),
        match_ratio(r"[<>{}()\[\]]"),
        size(array_distinct(split(value, ""))),
        value.rlike(_KNOWN_SECRET_PREFIX),
    ]


def _context_features() -> list[Column]:
    before, after, path = (
        lower(coalesce(name, lit(""))) for name in ("before", "after", "path")
    )
    previous_word = regexp_extract(before, r"([\w.-]+)\W*$", 1)
    return [
        before.rlike(r"[:=]\s*[\"']?$"),
        before.rlike(r"[\"']$"),
        before.rlike(r"://[^\s/]*:$") & after.startswith("@"),
        *(
            context.rlike(pattern)
            for context in (previous_word, before, after)
            for pattern in _CONTEXT_PATTERNS.values()
        ),
        *(path.rlike(pattern) for pattern in _PATH_PATTERNS.values()),
    ]
