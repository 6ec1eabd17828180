"""Declared schemas of the input tables and the stored feature tables."""

from pyspark.sql import types as T

KEY = ["id", "applicant_id", "question_id"]

RESPONSES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("applicant_id", T.LongType()),
    T.StructField("question_id", T.LongType()),
    T.StructField("answer_text", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
])

QUESTIONS = T.StructType([
    T.StructField("question_id", T.LongType()),
    T.StructField("question", T.StringType()),
])

WORDS = T.StructType([T.StructField("word", T.StringType())])

LANGUAGE_SAMPLES = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
])

WRITING_RULES = T.StructType([
    T.StructField("rule_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("pattern", T.StringType()),
])

TABLES = {
    "responses": RESPONSES,
    "questions": QUESTIONS,
    "stop_words": WORDS,
    "lexicon": WORDS,
    "language_samples": LANGUAGE_SAMPLES,
    "writing_rules": WRITING_RULES,
}

_KEY_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("applicant_id", T.LongType()),
    T.StructField("question_id", T.LongType()),
]


def feature_schema(*fields: T.StructField) -> T.StructType:
    """Key columns followed by the given feature columns."""
    return T.StructType(_KEY_FIELDS + list(fields))


STOP_WORD_FEATURES = feature_schema(T.StructField("stop_word_ct", T.LongType()))
DISTANCE_FEATURES = feature_schema(T.StructField("distance", T.LongType()))
LANGUAGE_FEATURES = feature_schema(T.StructField("lang", T.StringType()),
                                   T.StructField("score", T.DoubleType()))
SPELLING_FEATURES = feature_schema(
    T.StructField("result", T.ArrayType(T.StringType())),
    T.StructField("misspelled", T.ArrayType(T.StringType())),
    T.StructField("misspelled_ct", T.LongType()))

CATEGORIES = ["TYPOS", "GRAMMAR", "TYPOGRAPHY", "PUNCTUATION", "REDUNDANCY",
              "MISC", "CASING", "STYLE", "CONFUSED_WORDS", "COLLOCATIONS"]
CATEGORY_COLUMNS = [c.lower() for c in CATEGORIES]

GRAMMAR_FEATURES = feature_schema(
    T.StructField("text_hash", T.StringType()),
    T.StructField("mistakes", T.LongType()),
    *[T.StructField(c, T.LongType()) for c in CATEGORY_COLUMNS])

VOCABULARY = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("scope", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("term", T.StringType()),
    T.StructField("term_count", T.LongType()),
])

MATRIX = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("question_id", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("vector", T.ArrayType(T.IntegerType())),
])
