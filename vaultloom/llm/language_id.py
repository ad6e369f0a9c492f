"""Language identification by segmentation-marginalised unigram models.

All languages share the fixed vocabulary of a public tokenizer, and each has its own probability for
every piece. A text's likelihood in a language is the sum over all segmentations into pieces,
computed with the forward algorithm. The probabilities are fitted by expectation maximisation (Kudo,
"Subword regularization", 2018). No piece spans two words, so a text's likelihood is the product of
its word likelihoods, and each task scores a distinct word only once.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from vaultloom.llm.batches import BATCH_BYTES, iter_slices_by_bytes
from vaultloom.llm.lattice import Lattice, Trie
from vaultloom.llm.sampling import sample_per_class
from vaultloom.operators.keys import prepare_lookup
from vaultloom.session import materialize

UNDETERMINED = "und"
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SAMPLES_PER_LANGUAGE = 1000
EM_ITERATIONS = 4

# The model is broadcast, and takes 0.2 MB per language with a 50,000-piece vocabulary.
MAX_LANGUAGES = 500

# Longer words are scored in chunks, which only forces a piece boundary at each split.
MAX_WORD_BYTES = 256

# Weight of the uniform distribution mixed into the model, so that no text has zero probability.
_SMOOTHING = 0.01

# Limits on the (word, language) scores cached per task and computed per lattice.
_MAX_CACHED_SCORES = 1_600_000
_MAX_LATTICE_SCORES = 64_000


@dataclass(frozen=True)
class LanguageModel:
    """The log probability of each piece of `trie` (rows) in each of `languages` (columns)."""

    trie: Trie
    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def read_vocabulary(path: str | None = None) -> list[bytes]:
    """Read the pieces of a byte-level rank file (default: `VOCABULARY_FILE` in `$TOKENIZER_DIR`)."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return [
        base64.b64decode(line.split()[0]) for line in file.read_bytes().splitlines()
    ]


def train(
    docs: DataFrame,
    vocabulary: Sequence[bytes],
    sample_size: int = SAMPLES_PER_LANGUAGE,
    iterations: int = EM_ITERATIONS,
) -> LanguageModel:
    """Fit on at most `sample_size` full texts per `lang` in `docs` (`doc_id`, `text`, `lang`).

    Rows with a null id or language are ignored, as are languages whose texts have no letters.
    Any missing single-byte pieces are added to the vocabulary.
    """
    pieces = list(
        dict.fromkeys([*filter(None, vocabulary), *(bytes([n]) for n in range(256))])
    )
    trie = Trie(pieces)
    sampled_ids = sample_per_class(
        docs.select("doc_id", "lang").dropna(), "lang", sample_size
    )
    word_counts = materialize(
        docs.join(prepare_lookup(sampled_ids), ["doc_id", "lang"], "left_semi")
        .select("lang", _valid_utf8_text())
        .mapInArrow(_count_words, "lang string, word binary, count bigint")
        .groupBy("lang", "word")
        .agg(F.sum("count").alias("count"))
    )
    language_rows = word_counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    languages = tuple(sorted(row.lang for row in language_rows))
    log_probs = np.full((len(pieces), len(languages)), -np.log(len(pieces)), np.float32)
    for _ in range(iterations if languages else 0):
        log_probs = _run_em_step(word_counts, LanguageModel(trie, languages, log_probs))
    return LanguageModel(trie, languages, log_probs)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, the most likely language `lang_pred` and its posterior `score` per row.

    The prior is uniform, and ties are broken by language name. The result is `und` with score 0 if
    the text is null or has no letters, or if the model has no languages.
    """
    if not model.languages:
        return docs.selectExpr(
            "doc_id", f"'{UNDETERMINED}' AS lang_pred", "0D AS score"
        )
    log_probs = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)
    return docs.select("doc_id", _valid_utf8_text()).mapInArrow(
        partial(
            _predict_batches,
            trie=model.trie,
            languages=model.languages,
            table=log_probs,
        ),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double",
    )


def _valid_utf8_text() -> Column:
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def _index_words(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Return the distinct words in `texts`, and the row index and word id of each occurrence.

    Words are lower-cased, whitespace-delimited tokens, reduced to their runs of letters with one
    space before each run. The leading space is how the vocabulary marks the start of a word.
    """
    token_lists = pc.utf8_split_whitespace(texts)
    tokens = token_lists.flatten().dictionary_encode()
    has_letters = pc.match_substring_regex(tokens.dictionary, r"\pL")
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(tokens.dictionary), r"[^\pL\pM]+", " "
    )
    normalized = pc.binary_replace_slice(pc.ascii_trim(cleaned, " "), 0, 0, " ")
    words = pc.if_else(has_letters, normalized, None).dictionary_encode()
    word_ids = words.indices.fill_null(-1).to_numpy()[tokens.indices.to_numpy()]
    rows = token_lists.value_parent_indices().to_numpy()
    return (
        words.dictionary.cast(pa.binary()).to_pylist(),
        rows[word_ids >= 0],
        word_ids[word_ids >= 0],
    )


def _build_lattices(
    words: Sequence[bytes], trie: Trie, batch_size: int
) -> Iterator[tuple[list[int], Lattice]]:
    """Yield (word ids, lattice) for each batch of at most `batch_size` words or word chunks."""
    chunks = (
        (word_id, word[start : start + MAX_WORD_BYTES])
        for word_id, word in enumerate(words)
        for start in range(0, len(word), MAX_WORD_BYTES)
    )
    for batch in batched(chunks, batch_size):
        word_ids, texts = zip(*batch)
        yield list(word_ids), Lattice(texts, trie)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, rows, word_ids = _index_words(batch["text"])
        occurrences = pa.table({"lang": batch["lang"].take(rows), "word": word_ids})
        counts = occurrences.group_by(["lang", "word"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        word_bytes = pa.array(words, pa.binary()).take(counts["word"])
        columns = {
            "lang": counts["lang"],
            "word": word_bytes,
            "count": counts["count_all"],
        }
        yield from pa.table(columns).to_batches()


def _run_em_step(word_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    """Run one EM iteration and return the updated log probabilities.

    At most one count per (piece, language) is collected to the driver.
    """
    trie, languages = model.trie, model.languages
    log_probs = word_counts.sparkSession.sparkContext.broadcast(model.log_probabilities)

    def compute_expected_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(log_probs.value.shape)
        for batch in batches:
            for language in batch["lang"].unique():
                column = languages.index(language.as_py())
                lang_batch = batch.filter(pc.equal(batch["lang"], language))
                for word_ids, lattice in _build_lattices(
                    lang_batch["word"].to_pylist(), trie, _MAX_LATTICE_SCORES
                ):
                    weights = lang_batch["count"].to_numpy()[word_ids]
                    piece_counts[:, column] += lattice.expected_counts(
                        log_probs.value[:, column], weights
                    )
        nonzero_cells = np.flatnonzero(piece_counts)
        yield pa.record_batch(
            {"cell": nonzero_cells, "uses": piece_counts.flat[nonzero_cells]}
        )

    partial_sums = word_counts.mapInArrow(
        compute_expected_counts, "cell bigint, uses double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    log_probs.unpersist()
    piece_counts = np.zeros(model.log_probabilities.shape)
    piece_counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    smoothed = (1 - _SMOOTHING) * piece_counts / piece_counts.sum(
        axis=0
    ) + _SMOOTHING / len(piece_counts)
    return np.log(smoothed).astype(np.float32)


class _WordScoreCache:
    """Bounded cache of word log likelihoods.

    Entries are never evicted: the first words seen are cached, which covers the common ones.
    """

    def __init__(self, trie: Trie, log_probabilities: np.ndarray) -> None:
        self.trie, self.table = trie, log_probabilities
        self.languages = log_probabilities.shape[1]
        self.rows: dict[bytes, int] = {}
        self.scores = np.zeros(
            (_MAX_CACHED_SCORES // max(self.languages, 4), self.languages)
        )

    def of(self, words: Sequence[bytes]) -> np.ndarray:
        """Return a row of per-language scores for each of `words`, which must be distinct."""
        slots = np.array([self.rows.get(word, -1) for word in words], np.int64)
        misses = [words[position] for position in np.flatnonzero(slots < 0).tolist()]
        new_scores = np.zeros((len(misses), self.languages))
        for word_ids, lattice in _build_lattices(
            misses, self.trie, _MAX_LATTICE_SCORES // self.languages
        ):
            np.add.at(new_scores, word_ids, lattice.log_likelihoods(self.table))
        new_slots = range(
            len(self.rows), min(len(self.rows) + len(misses), len(self.scores))
        )
        self.rows.update(zip(misses, new_slots))
        self.scores[new_slots.start : new_slots.stop] = new_scores[: len(new_slots)]
        scores = self.scores[slots]
        scores[slots < 0] = new_scores
        return scores


def _predict_batches(
    batches: Iterable[pa.RecordBatch],
    trie: Trie,
    languages: Sequence[str],
    table: Broadcast,
) -> Iterator[pa.RecordBatch]:
    score_cache = _WordScoreCache(trie, table.value)
    labels = pa.array([*languages, UNDETERMINED])
    # Each chunk needs a score per (word, language), so use smaller chunks for more languages.
    chunk_bytes = BATCH_BYTES // math.ceil(len(languages) / 16)
    for chunk in (
        batch[part]
        for batch in batches
        for part in iter_slices_by_bytes(batch["text"], chunk_bytes)
    ):
        words, rows, word_ids = _index_words(chunk["text"])
        doc_scores = np.array(
            [
                np.bincount(rows, scores[word_ids], len(chunk))
                for scores in score_cache.of(words).T
            ]
        )
        has_letters = np.bincount(rows, minlength=len(chunk)) > 0
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "lang_pred": labels.take(
                    np.where(has_letters, doc_scores.argmax(axis=0), len(languages))
                ),
                "score": has_letters
                / np.exp(doc_scores - doc_scores.max(axis=0)).sum(axis=0),
            }
        )
