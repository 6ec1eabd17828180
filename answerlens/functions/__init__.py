"""Column-level text functions."""

from answerlens.functions.text import (
    clean_text, collapse_whitespace, default_clean_steps, digits_only, edit_distance,
    fill_text, fold_diacritics, has_letter, lowercase, remove_stop_words,
    replace_punctuation, spelling_tokens, split_hyphens, stop_word_count,
    strip_brackets, text_hash, trim_spaces, whitespace_tokens, word_tokens,
)
