"""Feature jobs: each keeps one stored feature table current.

Every job takes DataFrames for its inputs and folder paths for its stores,
so it runs unchanged against any source Spark can read.  The per-answer
jobs share :func:`answerlens.plans.incremental.run_incremental`; the
bag-of-words jobs freeze their vocabularies per version.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from answerlens import schemas
from answerlens.functions.text import edit_distance, stop_word_count, text_hash
from answerlens.operators import grammar, pca
from answerlens.operators.features import prompt_distances, stop_word_counts
from answerlens.operators.language import (
    LanguageModel, build_model, detect_language, fit_language_profiles, language_priors,
)
from answerlens.operators.matrix import bow_vectors, matrix_width_check
from answerlens.operators.pending import MAX_BROADCAST_KEYS, pending_matrix_rows
from answerlens.operators.prepare import (
    DEFAULT_QUESTIONS, MAX_BROADCAST_PROMPTS, attach_prompt, prepare_answers, usable_answers,
)
from answerlens.operators.sampling import assign_split, training_rows
from answerlens.operators.spelling import changed_unknown_words, unknown_words
from answerlens.operators.vocabulary import VOCABULARY_SIZE, clean_tokens, term_counts, top_terms
from answerlens.plans.incremental import MIN_ROWS, RunReport, run_incremental
from answerlens.schemas import KEY
from answerlens.session import reuse
from answerlens.sources.store import FeatureStore, PartitionedStore, latest_per_key, path_exists, rename
from answerlens.sources.tables import broadcast_if_small, keys_to_match, small_rows, small_values

MAX_STOP_WORDS = 100_000
ALL_SCOPE = "ALL"


# -- per-answer incremental jobs ----------------------------------------------

def stop_word_feature_job(responses: DataFrame, stop_words: DataFrame, store_path: str,
                          min_rows: int = MIN_ROWS, slices: int = 1, run_id: str | None = None,
                          max_slices: int | None = None) -> RunReport:
    """Keep ``(key, stop_word_ct)`` current for the prepared answers."""
    words = small_values(stop_words, "word", MAX_STOP_WORDS)
    store = FeatureStore(responses.sparkSession, store_path, schemas.STOP_WORD_FEATURES)
    return run_incremental(usable_answers(responses), lambda p: stop_word_counts(p, words),
                           store, "stop_word_ct", min_rows=min_rows, slices=slices,
                           run_id=run_id, max_slices=max_slices)


def prompt_distance_feature_job(responses: DataFrame, questions: DataFrame, store_path: str,
                                min_rows: int = MIN_ROWS, slices: int = 1,
                                run_id: str | None = None) -> RunReport:
    """Keep ``(key, distance)`` to the trimmed prompt current.  Answers whose
    question has no prompt are never scored."""
    source = attach_prompt(usable_answers(responses), questions)
    store = FeatureStore(responses.sparkSession, store_path, schemas.DISTANCE_FEATURES)
    return run_incremental(source, prompt_distances, store, "distance", min_rows=min_rows,
                           slices=slices, run_id=run_id)


def spelling_feature_job(responses: DataFrame, lexicon: DataFrame, store_path: str,
                         min_rows: int = MIN_ROWS, slices: int = 1,
                         run_id: str | None = None) -> RunReport:
    """Keep ``(key, result, misspelled, misspelled_ct)`` current; every result
    stays under its own answer's key."""
    store = FeatureStore(responses.sparkSession, store_path, schemas.SPELLING_FEATURES)

    def compute(pending: DataFrame) -> DataFrame:
        return unknown_words(pending, lexicon).select(*KEY, "result", "misspelled", "misspelled_ct")

    return run_incremental(usable_answers(responses), compute, store, "misspelled",
                           min_rows=min_rows, slices=slices, run_id=run_id)


def current_spelling(spark: SparkSession, store_path: str) -> DataFrame:
    """The newest stored spelling result of every answer text, and whether its unknown words ``changed`` since the first.

    Texts under one key are told apart by their tokens; those with equal tokens have equal results.
    """
    stored = FeatureStore(spark, store_path, schemas.SPELLING_FEATURES).read_batches().where(F.col("misspelled").isNotNull())
    # Tokens hold no white space, so they are shuffled as one text; of the first result only a digest is.
    words = lambda c: F.struct(F.xxhash64(c), F.xxhash64(F.lit("answerlens"), c))
    tokens = F.when(F.col("_text") == "", F.array().cast("array<string>")).otherwise(F.split("_text", " "))
    newest = stored.groupBy(*KEY, F.array_join("result", " ").alias("_text")).agg(F.max_by(F.struct("misspelled", "misspelled_ct"), "run_id").alias("now"),
                                                                                  F.min_by(words("misspelled"), "run_id").alias("first"))
    return newest.select(*KEY, tokens.alias("result"), "now.*", (words("now.misspelled") != F.col("first")).alias("changed"))


def lexicon_update_job(lexicon: DataFrame, store_path: str, run_id: str | None = None) -> int:
    """Bring stored spelling results up to date after words joined or left the lexicon.

    Ordinary runs never look at stored answers again.  This one appends a new
    row, under a new run id, for each answer whose unknown words changed, and returns
    their number; with an unchanged lexicon it writes nothing.  Read the results
    with :func:`current_spelling`.  A stopped run leaves nothing and can be repeated.
    """
    spark = lexicon.sparkSession
    store = FeatureStore(spark, store_path, schemas.SPELLING_FEATURES)
    changed = reuse(changed_unknown_words(current_spelling(spark, store_path).drop("changed"), lexicon))
    rows = changed.count()
    if rows:
        store.append(changed, run_id or store.next_run_id())
    return rows


LANGUAGE_PROFILE = T.StructType([
    T.StructField("lang", T.StringType()), T.StructField("gram", T.StringType()),
    T.StructField("gram_count", T.LongType()), T.StructField("rank", T.IntegerType())])
LANGUAGE_PRIOR = T.StructType([T.StructField("lang", T.StringType()),
                               T.StructField("samples", T.LongType())])


def load_or_train_language_model(samples: DataFrame, model_path: str) -> LanguageModel:
    """Reuse the stored profiles at ``model_path``; otherwise train and store them."""
    spark = samples.sparkSession
    current = f"{model_path}/current"
    if not path_exists(spark, current):
        # Both tables appear at once, so a stopped run leaves no half of a model.
        staging = f"{model_path}/_staging-{uuid.uuid4().hex[:8]}"
        fit_language_profiles(samples).write.parquet(f"{staging}/profiles")
        language_priors(samples).write.parquet(f"{staging}/priors")
        rename(spark, staging, current)
    profiles = spark.read.schema(LANGUAGE_PROFILE).parquet(f"{current}/profiles")
    priors = spark.read.schema(LANGUAGE_PRIOR).parquet(f"{current}/priors")
    return build_model(profiles, priors)


def language_feature_job(responses: DataFrame, samples: DataFrame, store_path: str,
                         model_path: str, min_rows: int = MIN_ROWS, slices: int = 1,
                         run_id: str | None = None) -> RunReport:
    """Keep ``(key, lang, score)`` current, with a stored, reused model."""
    model = load_or_train_language_model(samples, model_path)
    store = FeatureStore(responses.sparkSession, store_path, schemas.LANGUAGE_FEATURES)

    def compute(pending: DataFrame) -> DataFrame:
        return detect_language(pending, model, keys=KEY).select(*KEY, "lang", "score")

    return run_incremental(usable_answers(responses), compute, store, "lang",
                           min_rows=min_rows, slices=slices, run_id=run_id)


def grammar_feature_job(responses: DataFrame, rules: DataFrame, store_path: str,
                        slices: int = 1, run_id: str | None = None,
                        max_slices: int | None = None, lexicon: DataFrame | None = None) -> RunReport:
    """Keep writing-issue counts per ``(key, text_hash)`` current.

    Pending compares the key *and* the text hash, so an edited answer is
    computed again; there is no batch gate.  With a ``lexicon``, misspelled
    words count as typos.
    """
    rule_list = grammar.load_rules(rules)
    store = FeatureStore(responses.sparkSession, store_path, schemas.GRAMMAR_FEATURES)

    def compute(pending: DataFrame) -> DataFrame:
        if lexicon is not None:
            return grammar.issues_with_misspellings(pending, rule_list, lexicon, keep=[*KEY, "text_hash"])
        return grammar.issue_pivot(pending, rule_list, keep=[*KEY, "text_hash"])

    source = usable_answers(responses).withColumn("text_hash", text_hash("answer_text"))
    return run_incremental(source, compute, store, "mistakes",
                           compare=[*KEY, "text_hash"], min_rows=1, slices=slices,
                           run_id=run_id, max_slices=max_slices)


def grammar_latest(store_path: str, spark: SparkSession) -> DataFrame:
    """The stored grammar table with only the latest run's row per key and text."""
    store = FeatureStore(spark, store_path, schemas.GRAMMAR_FEATURES)
    rows = store.read_batches().drop("slice")
    return latest_per_key(rows, [*KEY, "text_hash"]).drop("run_id")


# -- vocabularies, matrix and PCA ---------------------------------------------

@dataclass
class BowPaths:
    """Folders of the bag-of-words stores under one root."""

    root: str

    @property
    def vocabulary(self) -> str:
        return f"{self.root}/vocabulary"

    @property
    def split(self) -> str:
        return f"{self.root}/split"

    @property
    def matrix(self) -> str:
        return f"{self.root}/matrix"

    @property
    def pca(self) -> str:
        return f"{self.root}/pca"


SPLIT = T.StructType([T.StructField("version", T.StringType()),
                      T.StructField("question_id", T.LongType()), T.StructField("id", T.LongType()),
                      T.StructField("text_hash", T.StringType()), T.StructField("split", T.StringType())])


def tokenised_answers(responses: DataFrame, stop_words: DataFrame,
                      questions: Sequence[int] = DEFAULT_QUESTIONS) -> DataFrame:
    """Prepared answers with their cleaned words, kept for the several passes over them."""
    words = small_values(stop_words, "word", MAX_STOP_WORDS)
    return reuse(clean_tokens(prepare_answers(responses, questions), words))


def fit_vocabularies(train: DataFrame, version: str, k: int = VOCABULARY_SIZE) -> DataFrame:
    """Top-``k`` vocabularies of every question plus scope ``ALL``, from one pass over the answers."""
    counts = reuse(term_counts(train))
    per_q = top_terms(counts, k=k).select(
        F.lit(version).alias("version"), F.col("question_id").cast("string").alias("scope"),
        "rank", "term", "term_count")
    overall = top_terms(counts.groupBy("term").agg(F.sum("term_count").alias("term_count")), group=None, k=k).select(
        F.lit(version).alias("version"), F.lit(ALL_SCOPE).alias("scope"), "rank", "term", "term_count")
    return per_q.unionByName(overall)


def stored_training_rows(rows: DataFrame, paths: BowPaths, version: str) -> DataFrame:
    """Those answers, or rows with an answer's ``text_hash``, that the stored split of ``version`` chose for training."""
    split = PartitionedStore(rows.sparkSession, paths.split, SPLIT, ["version"]).read(version=version)
    chosen = split.where(F.col("split") == "train").select("question_id", "id", "text_hash")
    hashed = rows if "text_hash" in rows.columns else rows.withColumn("text_hash", text_hash("answer_text"))
    return hashed.join(keys_to_match(chosen, MAX_BROADCAST_KEYS), ["question_id", "id", "text_hash"], "left_semi")


def load_or_fit_vocabulary(tokens: DataFrame, paths: BowPaths, version: str,
                           k: int = VOCABULARY_SIZE) -> DataFrame:
    """Reuse the stored scopes of ``version``; fit and store only missing ones.

    The training split of a question is stored with the version the first time
    that it has answers, so later runs see the same split whatever new answers
    arrive, and a question that comes later is split and fitted then.
    """
    spark = tokens.sparkSession
    vocab_store = PartitionedStore(spark, paths.vocabulary, schemas.VOCABULARY, ["version", "scope"])
    split_store = PartitionedStore(spark, paths.split, SPLIT, ["version"])
    stored_split = split_store.read(version=version)
    known = [r[0] for r in small_rows(stored_split.select("question_id").distinct(), 10_000)]
    late = tokens.where(~F.col("question_id").isin(known)) if known else tokens
    if not late.isEmpty():
        split = assign_split(late.select(*KEY, "answer_text"))
        split_store.append(split.select(F.lit(version).alias("version"), "question_id", "id",
                                        text_hash("answer_text").alias("text_hash"), "split"))
    # The first fit needs no look at the stored split, for which all texts would be shuffled.
    train = stored_training_rows(tokens, paths, version) if known else training_rows(assign_split(tokens))
    wanted = [str(q) for q in sorted(
        r[0] for r in small_rows(tokens.select("question_id").distinct(), 10_000))] + [ALL_SCOPE]
    stored = {r[0] for r in small_rows(
        vocab_store.read(version=version).select("scope").distinct(), 10_000)}
    missing = [s for s in wanted if s not in stored]
    if missing:
        fitted = fit_vocabularies(train, version, k).where(F.col("scope").isin(missing))
        vocab_store.append(fitted)
    return vocab_store.read(version=version)


def question_vocabulary(vocab: DataFrame) -> DataFrame:
    """Per-question vocabulary rows ``(question_id, rank, term, term_count)``."""
    return (vocab.where(F.col("scope") != ALL_SCOPE)
            .select(F.col("scope").cast("bigint").alias("question_id"), "rank", "term", "term_count"))


@dataclass
class MatrixReport:
    version: str
    pending: list
    width_check: list
    appended_rows: int


def bag_of_words_matrix_job(responses: DataFrame, stop_words: DataFrame, root: str,
                            version: str = "v1") -> MatrixReport:
    """Clean, split, fit or reuse frozen vocabularies, and top up the matrix.

    Stored vectors are checked against their vocabulary first; a wrong
    width is an error, an empty store is valid.  Only answers whose
    ``(question_id, id)`` has no vector of ``version`` get one.
    """
    return top_up_matrix(tokenised_answers(responses, stop_words), root, version)


def top_up_matrix(tokens: DataFrame, root: str, version: str) -> MatrixReport:
    """:func:`bag_of_words_matrix_job` for answers whose words are known already."""
    spark = tokens.sparkSession
    paths = BowPaths(root)
    vocab = question_vocabulary(load_or_fit_vocabulary(tokens, paths, version))
    matrix_store = PartitionedStore(spark, paths.matrix, schemas.MATRIX, ["version", "question_id"])
    stored = matrix_store.read(version=version)
    check = matrix_width_check(stored, vocab).collect()
    bad = [r for r in check if not r["valid"]]
    if bad:
        raise ValueError(f"stored vectors of the wrong width: {[r.asDict() for r in bad]}")
    pending = pending_matrix_rows(tokens, stored, version).checkpoint(eager=True)
    audit = pending.groupBy("question_id").count().collect()
    new = bow_vectors(pending, vocab, version=version).checkpoint(eager=True)
    appended = new.count()
    if appended:
        matrix_store.append(new)
    return MatrixReport(version, audit, check, appended)


def read_matrix(spark: SparkSession, root: str, version: str, question: int | None = None) -> DataFrame:
    """Stored vectors of one version (and optionally one question), partition-pruned."""
    store = PartitionedStore(spark, BowPaths(root).matrix, schemas.MATRIX, ["version", "question_id"])
    return store.read(version=version) if question is None else store.read(version=version,
                                                                             question_id=question)


def read_vocabulary(spark: SparkSession, root: str, version: str, scope: str | None = None) -> DataFrame:
    """Stored vocabulary rows of one version (and scope), distinct, in rank order."""
    store = PartitionedStore(spark, BowPaths(root).vocabulary, schemas.VOCABULARY, ["version", "scope"])
    df = store.read(version=version) if scope is None else store.read(version=version, scope=scope)
    return df.distinct().orderBy("scope", "rank")


PCA_MODEL = T.StructType([
    T.StructField("version", T.StringType()), T.StructField("question_id", T.LongType()),
    T.StructField("n", T.LongType()), T.StructField("mean", T.ArrayType(T.DoubleType())),
    T.StructField("variances", T.ArrayType(T.DoubleType())),
    T.StructField("components", T.ArrayType(T.ArrayType(T.DoubleType())))])


def pca_feature_job(responses: DataFrame, stop_words: DataFrame, root: str,
                    version: str = "v1", training_only: bool = False) -> DataFrame:
    """Top up the matrix, fit PCA for questions without a stored model, and score.

    Model, variances and loadings of newly fitted questions are published
    together under the version and never refitted.  Scores are stored too; rows
    scored before keep theirs.  With ``training_only``, models are fitted on the
    version's training answers and holdout answers are only scored.  Returns the
    scores of every matrix row.
    """
    spark = responses.sparkSession
    tokens = tokenised_answers(responses, stop_words)
    top_up_matrix(tokens, root, version)
    out = f"{BowPaths(root).pca}/version={version}"
    fits, scores = f"{out}/fits", f"{out}/scores"
    vectors = read_matrix(spark, root, version).distinct()
    vocab = question_vocabulary(read_vocabulary(spark, root, version))
    terms: dict[int, list[str]] = {}
    for r in small_rows(vocab.select("question_id", "rank", "term").orderBy("question_id", "rank"),
                        100_000):
        terms.setdefault(r["question_id"], []).append(r["term"])
    if path_exists(spark, fits):
        fitted = spark.read.schema(PCA_MODEL).parquet(f"{fits}/*/model")
        for r in small_rows(fitted.select("question_id"), 10_000):
            terms.pop(r["question_id"], None)
    if terms:
        fitting = vectors
        if training_only:
            # Texts and words become vectors first: only these are shuffled to find the training answers.
            known = bow_vectors(tokens.withColumn("text_hash", text_hash("answer_text")), vocab, version=version, carry=["text_hash"])
            fitting = stored_training_rows(known, BowPaths(root), version).select(vectors.columns).distinct()
        fresh = fitting.where(F.col("question_id").isin(list(terms)))
        models = pca.fit_models(fresh, {g: len(t) for g, t in terms.items()})
        name = uuid.uuid4().hex[:8]
        staging = f"{out}/_staging-{name}"
        pca.model_table(spark, models, version).write.parquet(f"{staging}/model")
        pca.variance_table(spark, models).write.parquet(f"{staging}/variance")
        pca.loadings_table(spark, models, terms).write.parquet(f"{staging}/loadings")
        rename(spark, staging, f"{fits}/{name}")
    found = pca.pca_scores(vectors, spark.read.schema(PCA_MODEL).parquet(f"{fits}/*/model"))
    store = PartitionedStore(spark, scores, found.schema, [])
    stored = store.read().select("question_id", "id").distinct()
    store.append(found.join(stored, ["question_id", "id"], "left_anti"))
    return store.read()


# -- the training table --------------------------------------------------------

def answer_features(answers: DataFrame, questions: DataFrame, stop_words: DataFrame,
                    lexicon: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per distinct answer (key and ``text_hash``) with its features.

    Stop words, distance and writing issues are map-side projections of the
    text, computed once per row; they ride along through the unknown-word
    regrouping, which is keyed on the answer and so needs no shuffle after
    preparation.  The whole table takes one pass over the answers, one
    shuffle and no join between feature tables.
    """
    words = small_values(stop_words, "word", MAX_STOP_WORDS)
    rule_list = grammar.load_rules(rules)
    prompts = broadcast_if_small(questions.select("question_id", F.trim("question").alias("question")),
                                 MAX_BROADCAST_PROMPTS)
    # Answers without a prompt keep a null distance.
    with_prompt = answers.join(prompts, "question_id", "left")
    projected = with_prompt.select(
        *KEY, "answer_text", text_hash("answer_text").alias("text_hash"),
        stop_word_count("answer_text", words).alias("stop_word_ct"),
        edit_distance("answer_text", "question").alias("distance"),
        grammar.mistakes(F.col("answer_text"), rule_list).alias("mistakes"))
    per_row = ["text_hash", "stop_word_ct", "distance", "mistakes"]
    spelled = unknown_words(projected, lexicon, carry=per_row)
    return spelled.select(*KEY, "text_hash", "stop_word_ct", "distance", "misspelled", "misspelled_ct", "mistakes")


def feature_training_table(responses: DataFrame, questions: DataFrame, stop_words: DataFrame,
                           lexicon: DataFrame, rules: DataFrame) -> DataFrame:
    """The features of every prepared answer side by side, for model training."""
    return answer_features(prepare_answers(responses), questions, stop_words, lexicon, rules).drop("misspelled")
