"""Unpruned n-gram language model over a full corpus, stored as trie shards on shared storage.

N-grams are sharded by their first word. To avoid skew, hot words (those with more tokens than a shard holds) are
salted across several shards by the second word. For scoring, each token stream sends its distinct n-grams to their
shards, receives two bytes per context word, and interpolates across n-gram orders locally.
"""

from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerlens.functions.expressions import collection_literal
from ledgerlens.llm.common.arrays import (
    list_sums,
    mix64,
    run_start_mask,
    stable_argsort,
)
from ledgerlens.llm.common.batches import (
    Batches,
    Columns,
    map_batches,
    map_contiguous_groups,
    whole,
)
from ledgerlens.llm.common.groups import workspace
from ledgerlens.llm.common.parcels import (
    PAYLOAD_SCHEMA,
    RecordCodec,
    coalesce_parts,
    map_by_address,
    pack,
    unpack,
)
from ledgerlens.llm.scoring.trie import Smoothing, Trie
from ledgerlens.llm.scoring.vocabulary import (
    WordCounts,
    build_id_streams,
    assign_word_ids,
    find_id_ranges,
    build_word_blocks,
)
from ledgerlens.sources.storage import (
    Folder,
    TempWorkspace,
    materialize,
    resolve_task_file_system,
)

_SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
_NGRAM_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class NgramSettings:
    """Model settings. ``discount`` is subtracted from each n-gram count; ``unigram_prior`` is added to each word count.

    ``shard_tokens`` affects cost and memory use, but not scores.
    """

    order: int = 3
    discount: float = 0.75
    unigram_prior: float = 0.1
    shard_tokens: int = 1 << 19

    def __post_init__(self):
        if self.order < 2 or not 0 < self.discount < 1 or self.unigram_prior <= 0:
            raise ValueError(
                "order must be at least 2, discount between 0 and 1, and unigram_prior above 0"
            )

    @property
    def counted(self) -> RecordCodec:
        """Codec for count records: an n-gram's word ids and its count."""
        return RecordCodec([np.int64] * (self.order + 1))

    @property
    def questions(self) -> RecordCodec:
        """Codec for lookup requests: stream id, index into the stream's distinct n-grams, and word ids."""
        return RecordCodec([np.int64, np.int32, *[np.int64] * self.order])

    @property
    def answers(self) -> RecordCodec:
        """Codec for lookup responses: n-gram index, then weight and probability codes for each word after the first."""
        return RecordCodec([np.int32, *[np.uint8] * 2 * (self.order - 1)])


@dataclass(frozen=True)
class NgramModel:
    """Model location and the lightweight metadata that every task needs.

    ``successors`` holds the distinct successor count of each hot word. Hot words have more tokens than a shard
    holds, and take the lowest ids.
    """

    folder: str
    settings: NgramSettings
    words: WordCounts
    successors: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NgramModel":
        """Load a model written by :func:`train_model`."""
        *settings, successors = spark.read.parquet(f"{folder}/settings").first()
        model = _init_model(
            spark, _qualify_path(spark, folder), NgramSettings(*settings)
        )
        return replace(model, successors=np.array(successors))

    @cached_property
    def smoothing(self) -> Smoothing:
        return Smoothing(self.settings.discount, self.words.tokens)

    @property
    def shards(self) -> int:
        return -(-self.words.tokens // self.settings.shard_tokens)

    def shard_file(self, shard: int) -> str:
        return f"{self.folder}/tries/{shard // 1000}/{shard}.arrow"

    def shards_of(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return each n-gram's shard from its first two word ids. Unknown words map to an arbitrary shard.

        Shards are equal-sized ranges of all tokens sorted by word id, so no shard lookup table is needed.
        """
        (origins, spans), id_ranges = self._stretches, find_id_ranges(
            self.words.first_ids, first
        )
        offsets = origins[id_ranges] + first * spans[id_ranges]
        hot_rows = np.flatnonzero(first < len(self.successors))
        offsets[hot_rows] += (mix64(second[hot_rows]) >> 1).view(np.int64) % spans[
            id_ranges[hot_rows]
        ]
        return offsets // self.settings.shard_tokens

    @cached_property
    def spread_weights(self) -> np.ndarray:
        """Smoothing weights for hot words, computed globally because no single shard has all their successors."""
        counts = self.words.count(np.arange(len(self.successors)))
        return self.smoothing.weights(self.successors, np.maximum(counts, 1))

    @cached_property
    def _stretches(self) -> tuple[np.ndarray, np.ndarray]:
        return self.words.origins(), np.append(self.words.tokens, self.words.counts[1:])


def train_model(
    docs: DataFrame, folder: str, settings: NgramSettings = NgramSettings()
) -> NgramModel:
    """Train on the full text of every document and write the model to a new ``folder`` shared by all executors.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended. Null text is
    treated as empty. Rows are not deduplicated.
    """
    with workspace(docs.sparkSession) as work:
        return _train(docs, lit(True), str(folder), settings, work)[0]


def score_documents(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the full text, and ``base_score`` is its unigram baseline. Null or
    empty text has only the end-of-text token. Duplicate rows and null ids are scored like any other row.
    A model trained on no data scores every text as 0.
    """
    spark = docs.sparkSession
    with workspace(spark) as work:
        with workspace(spark) as vocab_work:
            blocks = vocab_work.store(build_word_blocks(docs, lit(False)))
            streams = work.store(
                build_id_streams(
                    blocks, spark.read.parquet(f"{model.folder}/vocabulary")
                )
            )
        return _score(streams, model, work)


def train_and_score(
    docs: DataFrame, is_train: Column, settings: NgramSettings = NgramSettings()
) -> DataFrame:
    """Train on rows where ``is_train`` is true and score all rows, reading the text once. The model is discarded."""
    with workspace(docs.sparkSession) as work:
        model, streams = _train(docs, is_train, work.path(), settings, work)
        return _score(streams, model, work)


def _train(
    docs: DataFrame,
    is_train: Column,
    folder: str,
    settings: NgramSettings,
    work: TempWorkspace,
) -> tuple[NgramModel, DataFrame]:
    spark = docs.sparkSession
    folder = _qualify_path(spark, folder)
    with workspace(spark) as vocab_work:
        blocks = vocab_work.store(build_word_blocks(docs, is_train))
        assign_word_ids(blocks, vocab_work.store).write.parquet(f"{folder}/vocabulary")
        streams = work.store(
            build_id_streams(blocks, spark.read.parquet(f"{folder}/vocabulary"))
        )
    model = _init_model(spark, folder, settings)
    shared_model = spark.sparkContext.broadcast(model)
    ngram_counts = map_batches(
        streams.select("tokens"), partial(_count_ngrams, shared_model), PAYLOAD_SCHEMA
    )
    # Write a file for every shard, even an empty one, so that a missing file is always an error.
    empty_payload = lit(pack(*np.zeros((settings.order + 1, 0), np.int64)))
    payloads = ngram_counts.union(spark.range(model.shards).select("id", empty_payload))
    shard_counts = map_by_address(
        payloads,
        partial(_build_shard_trie, shared_model),
        "word_id long, successors long",
    )
    successors = np.zeros_like(model.successors)
    for word_id, total in shard_counts.groupBy("word_id").sum("successors").collect():
        successors[word_id] = total
    settings_columns = [
        lit(value).alias(name) for name, value in asdict(settings).items()
    ]
    settings_columns.append(
        collection_literal(successors.tolist(), "array<long>").alias("successors")
    )
    spark.range(1, numPartitions=1).select(*settings_columns).write.parquet(
        f"{folder}/settings"
    )
    return replace(model, successors=successors), streams


def _qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI. Tasks need it because they open trie files without Spark."""
    location = Folder(spark, folder).full_location
    try:
        resolve_task_file_system(location)
    except (pa.ArrowException, OSError) as error:
        raise ValueError(
            f"tries need a folder that is mounted or that PyArrow can reach, not {location}"
        ) from error
    return location


def _init_model(
    spark: SparkSession, folder: str, settings: NgramSettings
) -> NgramModel:
    """Create a model from its saved vocabulary, with successor counts set to zero."""
    word_counts = WordCounts.of(spark.read.parquet(f"{folder}/vocabulary"))
    n_hot_ids = word_counts.first_ids[
        1 + np.count_nonzero(word_counts.counts > settings.shard_tokens)
    ]
    return NgramModel(folder, settings, word_counts, np.zeros(n_hot_ids, np.int64))


def _score(streams: DataFrame, model: NgramModel, work: TempWorkspace) -> DataFrame:
    shared_model = streams.sparkSession.sparkContext.broadcast(model)
    messages = streams.selectExpr("stream AS address", "tokens AS parcel", "doc_ids")
    if model.words.tokens:
        requests = map_batches(
            streams.select("stream", "tokens"),
            partial(_emit_lookup_requests, shared_model),
            PAYLOAD_SCHEMA,
        )
        # Rebalance so that requests to a hot shard can be split across tasks.
        rebalanced = requests.hint("rebalance", "address").sortWithinPartitions(
            "address"
        )
        responses = work.store(
            map_contiguous_groups(
                rebalanced,
                "address",
                partial(_serve_lookup_requests, shared_model),
                PAYLOAD_SCHEMA,
            )
        )
        messages = messages.unionByName(responses, allowMissingColumns=True)
    return materialize(
        map_by_address(messages, partial(_interpolate, shared_model), _SCORE_SCHEMA)
    )


def _distinct_ngrams(
    model: NgramModel, tokens: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the shards and word ids of a stream's distinct n-grams, and an inverse index.

    The inverse index maps each token to the n-gram that starts at the previous token.
    """
    ngrams = [np.roll(tokens, 1), tokens]
    for offset in range(1, model.settings.order - 1):
        can_extend = (ngrams[-1] != model.words.end_id) & (ngrams[-1] != 0)
        ngrams.append(np.roll(tokens, -offset) * can_extend)
    return _deduplicate_ngrams(model.shards_of(*ngrams[:2]), *ngrams)


def _deduplicate_ngrams(
    shards: np.ndarray, *ngrams: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Deduplicate n-grams and sort them by shard. Hash collisions may leave duplicates, which is harmless."""
    hashes = np.zeros(len(shards), np.uint64)
    for words in ngrams:
        hashes += words.view(np.uint64)
        hashes *= 0x9E3779B97F4A7C15
    order = stable_argsort(shards << 24 | (hashes >> 40).view(np.int64))
    ngrams = [words.take(order) for words in ngrams]
    is_run_start = run_start_mask(*ngrams)
    inverse = np.empty_like(order)
    inverse[order], run_starts = np.cumsum(is_run_start) - 1, np.flatnonzero(
        is_run_start
    )
    return [
        shards.take(order[run_starts]),
        *(words.take(run_starts) for words in ngrams),
    ], inverse


def _count_ngrams(shared_model: Broadcast, batches: Batches) -> Columns:
    model = shared_model.value
    for tokens, lengths, is_train in (
        unpack(stream.as_py()) for batch in batches for stream in batch["tokens"]
    ):
        distinct, inverse = _distinct_ngrams(
            model, tokens[np.repeat(is_train, lengths)]
        )
        yield model.settings.counted.to_parcels(*distinct, np.bincount(inverse))


def _build_shard_trie(shared_model: Broadcast, shard: int, batches: Batches) -> Columns:
    model, accumulated = shared_model.value, []
    payloads = (batch["parcel"] for batch in batches)
    for columns in model.settings.counted.of_parcels(
        payloads, 2 * model.settings.shard_tokens
    ):
        if accumulated:
            # Only a very frequent bigram makes a shard oversized. Aggregate its n-gram counts incrementally.
            *keys, counts = next(coalesce_parts([accumulated, columns]))
            (_, *distinct), inverse = _deduplicate_ngrams(np.zeros_like(keys[0]), *keys)
            columns = [*distinct, np.bincount(inverse, counts)]
        accumulated = columns
    *ngrams, counts = accumulated
    trie = Trie.of(ngrams, counts, model.words.count(ngrams[0]), model.smoothing)
    trie.write(model.shard_file(shard))
    successors = trie.successor_counts(np.arange(len(model.successors)))
    yield np.flatnonzero(successors), successors[successors > 0]


def _emit_lookup_requests(shared_model: Broadcast, batches: Batches) -> Columns:
    """Emit one request per distinct n-gram, tagged with its stream id and its index within that stream."""
    model = shared_model.value
    for stream, tokens in (row for batch in batches for row in zip(*batch.columns)):
        (shards, *ngrams), _ = _distinct_ngrams(model, unpack(tokens.as_py())[0])
        request_keys = np.full(len(shards), stream.as_py()), np.arange(
            len(shards), dtype=np.int32
        )
        yield model.settings.questions.to_parcels(shards, *request_keys, *ngrams)


def _serve_lookup_requests(
    shared_model: Broadcast, shard: int, batches: Batches
) -> Columns:
    model = shared_model.value
    trie = Trie.open(model.shard_file(shard))
    payloads = (batch["parcel"] for batch in batches)
    for streams, indices, *ngrams in model.settings.questions.of_parcels(
        payloads, _NGRAM_BATCH_SIZE
    ):
        codes = trie.look_up(ngrams)
        is_hot = ngrams[0] < len(model.successors)
        codes[0][is_hot] = model.spread_weights[ngrams[0][is_hot]]
        yield model.settings.answers.to_parcels(streams, indices, *codes)


def _interpolate(shared_model: Broadcast, stream: int, batches: Batches) -> Columns:
    model = shared_model.value
    messages = whole(batches)
    (stream_row,), responses = messages.drop_null().to_pylist(), messages[
        "parcel"
    ].filter(messages["doc_ids"].is_null())
    tokens, lengths, _ = unpack(stream_row["parcel"])
    counts = model.words.count(tokens)
    prior = model.settings.unigram_prior
    unigram_probs = token_probs = (counts + prior) / (
        model.words.tokens + prior * (model.words.words + 1)
    )
    for indices, *codes in model.settings.answers.of_parcels([responses]):
        row_by_ngram = np.empty_like(indices)
        codebook = model.smoothing.values()
        row_by_ngram[indices] = np.arange(len(indices))
        row_by_token = row_by_ngram.take(_distinct_ngrams(model, tokens)[1])
        for lag, (weight_codes, prob_codes) in enumerate(zip(codes[::2], codes[1::2])):
            # An n-gram that starts in the previous document is truncated at its end, so it has no effect here.
            rows = np.roll(row_by_token, lag)
            token_probs = (
                codebook.take(prob_codes.take(rows))
                + codebook.take(weight_codes.take(rows)) * token_probs
            )
    n_known = list_sums((counts > 0).astype(np.int64), lengths)
    scores = (
        list_sums(np.log10(column), lengths) for column in (unigram_probs, token_probs)
    )
    yield stream_row["doc_ids"], lengths, n_known, np.full(
        len(lengths), model.words.tokens
    ), *scores
