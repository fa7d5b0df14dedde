"""Find credentials in texts and tell them from strings that only look like some.

Any long run of key-like characters with a digit or an inner capital in it is a
candidate; most are identifiers, checksums, card or part numbers. A random forest, trained on findings
that people have labelled, removes those false positives from how the string is
built, how much of it is ordinary words, where the text comes from and which
words stand beside it. Everything runs on DataFrame functions and Spark's own
random forest.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.columns import plain

SHORTEST = 16
CANDIDATE = rf"[A-Za-z0-9_+/=-]{{{SHORTEST},}}"
KEY_LIKE = r"\d|[a-z][A-Z]"
# A name in front of the value, as in token=...; padding at the end of base64 is no name.
NAME = r"^[A-Za-z0-9_-]+=(?=[^=])"
# Credentials that carry a mark of their own: access key identifiers, tokens of code hosts, of chat, payment and map services.
MARKED_FORMS = (
    r"(AKIA|ASIA)[0-9A-Z]{16}",
    r"gh[opsur]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,}|glpat-[A-Za-z0-9_-]{20,}",
    r"xox[abeprs]-[A-Za-z0-9-]{10,}|[rs]k_(live|test)_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{35}",
)
# Forms that credentials share with checksums: hexadecimal digits, and 30, 16, 32 or 64 bytes in base64.
OPAQUE_FORMS = (
    r"([0-9a-f]{32}|[0-9A-F]{32})|([0-9a-f]{40}|[0-9A-F]{40})|([0-9a-f]{64}|[0-9A-F]{64})",
    r"(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])([A-Za-z0-9+/]{40}|[A-Za-z0-9+/]{22}==|[A-Za-z0-9+/]{43}=|[A-Za-z0-9+/]{86}==)",
)
# Words that often stand beside credentials, beside checksums, beside made-up credentials, and inside harmless identifiers.
CREDENTIAL_WORDS = ("token", "secret", "password", "passwd", "apikey", "api_key", "key", "auth", "credential", "bearer", "private")
CHECKSUM_WORDS = ("commit", "revision", "merge", "sha1", "sha256", "sha512", "md5", "checksum", "digest", "hash", "integrity", "etag")
PLACEHOLDER_WORDS = ("example", "sample", "dummy", "placeholder", "fake", "test", "changeme", "redacted")
DICTIONARY = (
    "account", "build", "client", "code", "commit", "config", "data", "date", "default", "document", "error", "example", "file",
    "group", "image", "index", "item", "list", "local", "mail", "name", "number", "order", "page", "part", "path", "product",
    "report", "sample", "server", "service", "session", "state", "system", "test", "time", "type", "user", "value", "version",
)
TEST_PATH = r"(?i)(^|[/_.-])(tests?|examples?|samples?|fixtures?|mocks?|docs?)([/_.-]|$)"
FEATURES = (
    "length", "letter_runs", "capital_runs", "digit_runs", "digit_share", "different_share", "dictionary_share",
    "test_path", "credential_beside", "checksum_beside", "placeholder_beside", "assigned", "quoted",
)


def _any_word(text: Column, words: tuple[str, ...]) -> Column:
    return text.rlike("(?i)(" + "|".join(words) + ")").cast("double")


def find_candidates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """One row per candidate: ``doc_id, word, run, value`` and the features.

    ``word`` is the number of the word in the text and ``run`` that of the
    key-like run in the word, both from 0: text without spaces, such as compact
    JSON or a query string, can hold many in one word. A run's neighbours are
    the runs beside it in its word, or the words around where there are none; a
    name in front of the value, as in ``token=...``, counts as one too. Runs under
    16 characters are no candidates, so short passwords are not found.
    Null texts and texts without candidates give no row; a null path counts as
    an ordinary one. Repeated rows give their candidates again.
    """
    words = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(path), F.lit("")).alias("path"), F.split(plain(text), r"\s+").alias("words"))
    looks = lambda w, _: (F.length(w) >= SHORTEST) & w.rlike(KEY_LIKE) & w.rlike(CANDIDATE)
    numbered = F.transform("words", lambda w, i: F.when(looks(w, i), F.struct(i.alias("word"), w.alias("raw"))))
    found = words.withColumn("at", F.filter(numbered, lambda x: x.isNotNull())).where(F.size("at") > 0)
    around = lambda i, k: F.coalesce(F.get("words", i + k), F.lit(""))
    near = F.transform("at", lambda x: F.struct(
        x["word"].alias("word"), x["raw"].alias("raw"),
        F.concat_ws(" ", around(x["word"], -2), around(x["word"], -1)).alias("before"), around(x["word"], 1).alias("after"),
    ))
    runs, gaps = F.regexp_extract_all("raw", F.lit(CANDIDATE), F.lit(0)), F.split("raw", CANDIDATE)
    parts = found.select("doc_id", "path", F.inline(near)).select(
        "doc_id", "path", "word", runs.alias("value"),
        F.concat(F.array(F.concat("before", F.lit(" "))), runs).alias("previous"), gaps.alias("ahead"),
        F.slice(gaps, 2, F.size(gaps)).alias("behind"),
        F.concat(F.slice(runs, 2, F.size(runs)), F.array(F.concat(F.lit(" "), "after"))).alias("next"),
    )
    each = F.posexplode(F.arrays_zip("value", "previous", "ahead", "behind", "next")).alias("run", "part")
    rows = parts.select("doc_id", "path", "word", each).select("doc_id", "path", "word", "run", "part.*").where(F.col("value").rlike(KEY_LIKE))
    value, size = F.col("value"), F.length("value")
    beside = F.concat("previous", "ahead", F.lit(" "), "behind", "next", F.lit(" "), F.regexp_extract(value, NAME, 0))
    runs = lambda kind: F.regexp_count(value, F.lit(f"[{kind}]+")).cast("double")
    return rows.select(
        "doc_id", "word", "run", "value",
        size.cast("double").alias("length"),
        runs("a-z").alias("letter_runs"), runs("A-Z").alias("capital_runs"), runs("0-9").alias("digit_runs"),
        (F.regexp_count(value, F.lit("[0-9]")) / size).alias("digit_share"),
        (F.size(F.array_distinct(F.split(value, ""))) / size).alias("different_share"),
        (1 - F.length(F.regexp_replace(value, "(?i)(" + "|".join(DICTIONARY) + ")", "")) / size).alias("dictionary_share"),
        F.col("path").rlike(TEST_PATH).cast("double").alias("test_path"),
        _any_word(beside, CREDENTIAL_WORDS).alias("credential_beside"),
        _any_word(beside, CHECKSUM_WORDS).alias("checksum_beside"),
        _any_word(beside, PLACEHOLDER_WORDS).alias("placeholder_beside"),
        F.concat("previous", "ahead").rlike(r"[=:]\W*$").cast("double").alias("assigned"),
        F.concat("ahead", "behind").rlike("[\"'`]").cast("double").alias("quoted"),
    )


def label_by_form() -> Column:
    """A first label for candidates that nobody has looked at: 1, 0, or null where form and context do not tell.

    A marked form is a credential anywhere. An opaque one is a credential only
    beside a word for credentials and none for checksums or placeholders: commit
    ids and file checksums look the same. What is assigned to a credential's
    name in no known form may be a password and gets no label.
    """
    value = F.regexp_replace("value", NAME, "")
    has = lambda forms: value.rlike("^(" + "|".join(forms) + ")$")
    named = (F.col("credential_beside") == 1) & (F.col("checksum_beside") == 0) & (F.col("placeholder_beside") == 0)
    return F.when(has(MARKED_FORMS) | (has(OPAQUE_FORMS) & named), 1).when(~has(OPAQUE_FORMS) & named, None).otherwise(0)


def learn_findings(labelled: DataFrame, label: str = "label", trees: int = 30, depth: int = 6, seed: int = 7) -> PipelineModel | None:
    """Train the forest on candidates with a label: 1 for a credential, 0 for a false positive.

    Rows without a label are left out. None if there is nothing to learn from.
    """
    known = labelled.where(F.col(label).isin(0, 1)).withColumn(label, F.col(label).cast("double"))
    if known.isEmpty():
        return None
    forest = RandomForestClassifier(featuresCol="features", labelCol=label, numTrees=trees, maxDepth=depth, seed=seed, probabilityCol="chance")
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(known)


def scan(candidates: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``doc_id, word, run, length, value_sha256, score, secret`` per candidate; the value itself is not passed on.

    Without a model every candidate is reported, with score 1.
    """
    shown = ["doc_id", "word", "run", F.col("length").cast("int").alias("length"), F.sha2("value", 256).alias("value_sha256")]
    if model is None:
        return candidates.select(*shown, F.lit(1.0).alias("score"), F.lit(True).alias("secret"))
    chance = vector_to_array("chance")
    score = F.when(F.size(chance) > 1, F.get(chance, F.lit(1))).otherwise(F.lit(0.0))
    return model.transform(candidates).select(*shown, score.alias("score"), (score >= 0.5).alias("secret"))
