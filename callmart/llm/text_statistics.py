"""Character, word and line counts used for text quality filtering."""

from string import whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from callmart.llm.batches import make_chunked_udf, text_or_empty
from callmart.llm.ragged import owners, sums
from callmart.llm.texts import (
    TokenizedTexts,
    all_characters,
    to_code_points,
    dense_row_ids,
    window_starts,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3

STATISTICS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": f"characters among {SYMBOLS}",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a three-word window that the text has more than once",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_letters": "letters of any script",
    "n_capitals": "upper-case letters",
    "n_digits": "digits",
}

_OTHER, _BLANK, _SYMBOL, _DIGIT, _SMALL_LETTER, _CAPITAL = range(6)


def text_statistics(text: Column | str) -> Column:
    """Compute a struct of exact :data:`STATISTICS` over each full text. All counts are 0 for null or empty texts."""
    characters = all_characters()
    is_letter = np.char.isalpha(characters)
    class_lookup = np.full(len(characters), _OTHER, np.uint8)
    class_lookup[np.char.isdigit(characters)] = _DIGIT
    class_lookup[is_letter] = _SMALL_LETTER
    class_lookup[is_letter & np.char.isupper(characters)] = _CAPITAL
    class_lookup[[ord(symbol) for symbol in SYMBOLS]] = _SYMBOL
    class_lookup[[ord(char) for char in whitespace]] = _BLANK

    def compute_statistics(texts: pa.Array) -> pa.Array:
        counts = (
            _count_characters(texts, class_lookup)
            | _count_words(texts)
            | _count_lines(texts)
        )
        return pa.StructArray.from_arrays(
            [counts[name] for name in STATISTICS], list(STATISTICS)
        )

    fields = ", ".join(f"{name}: long" for name in STATISTICS)
    return make_chunked_udf(compute_statistics, f"struct<{fields}>")(
        text_or_empty(text)
    )


def _count_characters(
    texts: pa.Array, class_lookup: np.ndarray
) -> dict[str, np.ndarray]:
    code_points, offsets = to_code_points(texts.to_pylist())
    char_classes = class_lookup[code_points]
    n_capitals = sums(char_classes == _CAPITAL, offsets)
    return {
        "word_chars": sums(char_classes != _BLANK, offsets),
        "n_symbols": sums(char_classes == _SYMBOL, offsets),
        "n_letters": sums(char_classes == _SMALL_LETTER, offsets) + n_capitals,
        "n_capitals": n_capitals,
        "n_digits": sums(char_classes == _DIGIT, offsets),
    }


def _count_words(texts: pa.Array) -> dict[str, np.ndarray]:
    words = TokenizedTexts.of(texts)
    word_ids = words.ids()
    n_words = np.diff(words.text_offsets)
    text_indices = owners(n_words)
    starts, _ = window_starts(words.text_offsets, REPEAT_WINDOW)
    window_ids = dense_row_ids(
        text_indices[starts],
        *(word_ids[starts + offset] for offset in range(REPEAT_WINDOW)),
    )
    repeat_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    in_repeat = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_WINDOW):
        in_repeat[repeat_starts + offset] = True
    return {
        "n_words": n_words,
        "n_repeat_words": sums(in_repeat, words.text_offsets),
        "n_distinct_words": _count_distinct(text_indices, word_ids, len(texts)),
    }


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = pc.binary_length(pc.ascii_trim(lines, whitespace)).to_numpy() > 0
    text_indices = lines_by_text.value_parent_indices().to_numpy()[has_word]
    n_lines = np.bincount(text_indices, minlength=len(texts))
    line_ids = lines.dictionary_encode().indices.to_numpy()[has_word]
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines - _count_distinct(text_indices, line_ids, len(texts)),
    }


def _count_distinct(
    text_indices: np.ndarray, ids: np.ndarray, n_texts: int
) -> np.ndarray:
    pairs = np.sort(text_indices << 32 | ids)
    return np.bincount(pairs[np.diff(pairs, prepend=-1) != 0] >> 32, minlength=n_texts)
