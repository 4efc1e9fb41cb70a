"""A training corpus from raw documents: drop what is in no language, keep one
of each group of near-copies, cut repeated passages, redact personal data and
pack the rest into training sequences.

Every stage takes (spark, docs, sf_dir) and its result is written to the
cluster's shared folder before the next one reads it.  Null and empty texts are
in no language and go first; repeated rows are near-copies, but share an id and
stay together; an empty table stays empty.  Further columns are kept as they
are until packing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.language_id import UNDETERMINED, fit_language_model, with_language
from reviewlake.llm.packing import pack_documents
from reviewlake.llm.personal_data import with_personal_data
from reviewlake.llm.repeated_text import remove_repeats
from reviewlake.llm.shingle_join import shingle_components
from reviewlake.session import new_output_dir

MIN_LANGUAGE_SCORE = 0.2


def _own(name: str) -> str:
    return name if name in ("doc_id", "text") else f"own_{name}"


def _set_apart(docs: DataFrame) -> DataFrame:
    """``docs`` with columns renamed, so that no operator's result replaces one."""
    return docs.toDF(*map(_own, docs.columns))


def _documents(df: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of the documents under their own names."""
    return df.select(*(F.col(_own(name)).alias(name) for name in columns))


def _with_text(df: DataFrame, text, columns: list[str]) -> DataFrame:
    """``df`` with a new text and its length, in the columns of the documents."""
    return _documents(df.withColumn("text", text).withColumn("own_n_chars", F.length("text").cast("long")), columns)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters or that resemble no known language, and
    names the language of those that have none.  Where no document names its
    language there is nothing to compare with, and all stay."""
    model = fit_language_model(docs)
    if model is None:
        return docs
    told = with_language(_set_apart(docs), model)
    kept = told.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return _documents(kept.withColumn("own_lang", F.coalesce("own_lang", "lang_pred")), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-copies."""
    copies = shingle_components(docs).where(F.col("component_id") != F.col("doc_id"))
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts strings that an earlier document holds; documents of which nothing
    but white space is left go."""
    left = remove_repeats(_set_apart(docs))
    # A cut may split a character; what remains of it is no text.
    whole = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    text = F.when(F.col("n_removed") > 0, whole).otherwise(F.col("text"))
    gone = (F.col("n_removed") > 0) & ~F.col("text").rlike(r"\S")
    return _with_text(left.withColumn("text", text).where(~gone), F.col("text"), docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by its kind."""
    return _with_text(with_personal_data(_set_apart(docs)), F.col("redacted"), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in their training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language identification", identify_languages),
    ("near-copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
