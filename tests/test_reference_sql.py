"""Reports against the DuckDB reference SQL shipped beside them."""

import pytest

from answerlens.plans import answers, language, vocabulary
from answerlens.plans.reference_sql import statements
from tests.compare import diff

REPORTS = {
    "prepared_answers": answers.prepared_answers,
    "responses_source_read": answers.responses_source_read,
    "answers_with_prompts": answers.answers_with_prompts,
    "stop_word_counts": answers.stop_word_counts,
    "whitespace_tokens": answers.whitespace_tokens,
    "spelling_tokens": answers.spelling_tokens,
    "unknown_words": answers.unknown_words,
    "split_hyphens": answers.split_hyphens,
    "training_split": vocabulary.training_split,
    "holdout_rows": vocabulary.holdout_rows,
    "corpus_lexicon": language.corpus_lexicon,
}


def test_every_statement_has_a_report():
    assert set(statements()) <= set(REPORTS)
