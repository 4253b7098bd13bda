"""Language-model scores of whole documents.

A gated recurrent network reads every document from start to end and predicts
each token in two steps: its class, then the member within the class, both
from the network's state.  The 215 most frequent words are members of their
own; the others share 40 members by their form, and within these a word has
its frequency among all training tokens.  The network starts from a small
sample, then learns from all training texts in the tasks, whose weights are
averaged after each round.  The plain word-frequency score beside the model's
rests on the counts of all training tokens.

Frequent words are counted in the tasks from a table that can't outgrow
``HEAD``: at most that many words can each make up more than ``1 / HEAD`` of
all tokens.  The other words of each document meet their counts in a join.
"""

from __future__ import annotations

import copy
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscore.llm.common import map_rows, saved, table, utf8
from spanscore.llm.recurrent import SYMBOLS, FactoredNetwork, Steps
from spanscore.session import ship_package

#: Stands for the end of a text; no word holds a line break.
END = b"\n"
HEAD = 1_000_000
FORMS = 40
TOP_WORDS = SYMBOLS - FORMS - 1
STRETCH = 256
#: Stretches that a task learns from at once, and the size of its steps then.
GROUP, RATE = 128, 0.005
#: The training texts are dealt to this many rounds.
ROUNDS = 2
MEMO_WORDS = 500_000


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, and one end."""
    return [*utf8(text).lower().split(), END]


def form(word: bytes) -> int:
    """A word's group: five steps of length by eight groups of last characters."""
    return min(len(word) // 3, 4) * 8 + word[-1] % 8


def key_of(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) - (1 << 63)


class Symbols(dict):
    """Remembers the symbol of each word: 0 the end, then frequent words, then forms."""

    def __init__(self, top: dict[int, int]) -> None:
        super().__init__()
        self.top = top

    def __missing__(self, word: bytes) -> int:
        if len(self) > MEMO_WORDS:
            self.clear()
        number = self[word] = self.of(word, key_of(word))
        return number

    def of(self, word: bytes, key: int) -> int:
        return 0 if word == END else self.top.get(key, 1 + TOP_WORDS + form(word))


class Vocabulary(dict):
    """Numbers words as they come and keeps each one's hash, symbol and count, 0 if it is rare."""

    def __init__(self, top: dict[int, int], head_keys: np.ndarray, head_counts: np.ndarray) -> None:
        super().__init__()
        self.symbols_of, self.head_keys, self.head_counts = Symbols(top), head_keys, head_counts
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new: list[tuple[int, int]] = []
        self.keys, self.symbols, self.counts = np.zeros(0, np.int64), np.zeros(0, np.uint8), np.zeros(0, np.int64)

    def __missing__(self, word: bytes) -> int:
        key = key_of(word)
        self.new.append((key, self.symbols_of.of(word, key)))
        number = self[word] = len(self)
        return number

    def read(self, texts: pa.Array) -> list[np.ndarray]:
        """The numbers of each text's tokens; the arrays cover all of them afterwards."""
        if len(self) > MEMO_WORDS:
            self.forget()
        rows = [np.fromiter(map(self.__getitem__, tokens(text.as_py())), np.int32) for text in texts]
        if self.new:
            keys, symbols = (np.array(c) for c in zip(*self.new))
            place = np.minimum(np.searchsorted(self.head_keys, keys), max(0, len(self.head_keys) - 1))
            counts = np.where(self.head_keys[place] == keys, self.head_counts[place], 0) if len(self.head_keys) else np.zeros_like(keys)
            self.keys, self.counts = np.append(self.keys, keys), np.append(self.counts, counts)
            self.symbols, self.new = np.append(self.symbols, symbols.astype(np.uint8)), []
        return rows


def token_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(key, form, n)``: how often each token occurs in all texts."""
    def run(batch):
        seen: Counter[bytes] = Counter()

        def rows():
            return {"key": [key_of(w) for w in seen], "form": [form(w) for w in seen],
                    "n": list(seen.values())}

        for text in batch.column(0):
            seen.update(tokens(text.as_py()))
            if len(seen) > MEMO_WORDS:
                yield rows()
                seen.clear()
        yield rows()

    return (map_rows(docs.select(text_col), run, "key bigint, form int, n bigint")
            .groupBy("key").agg(F.max("form").alias("form"), F.sum("n").alias("n")))


def symbol_stretches(docs: DataFrame, text_col: str, symbols: Symbols, most: int, order: list) -> np.ndarray:
    """Up to ``most`` stretches of ``STRETCH`` symbols from the first documents by ``order``."""
    def run(batch):
        for text in batch.column(0):
            sequence = np.fromiter(map(symbols.__getitem__, tokens(text.as_py())), dtype=np.uint8)
            sequence = np.pad(sequence, (0, -len(sequence) % STRETCH))
            parts = sequence.reshape(-1, STRETCH)
            yield {"part": [p.tobytes() for p in parts], "place": list(range(len(parts)))}

    sample = docs.orderBy(*order).limit(most).select(text_col).repartition(16)
    rows = map_rows(sample, run, "part binary, place bigint").orderBy(F.xxhash64("part", "place"), "part").limit(most).collect()
    return np.array([np.frombuffer(r[0], dtype=np.uint8) for r in rows]).reshape(-1, STRETCH)


def learn_from_all(network: FactoredNetwork, docs: DataFrame, id_col: str, text_col: str, top: dict[int, int]) -> None:
    """Train the network on every text, each read once.

    In each round the tasks start from the same weights and learn from their
    own texts; then the weights are averaged by the number of tokens read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    for number in range(ROUNDS):
        sent = spark.sparkContext.broadcast((network, top))

        def learn(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            own, symbols = copy.deepcopy(sent.value[0]), Symbols(sent.value[1])
            steps, waiting, size, read = Steps(own), [], 0, 0
            for batch in batches:
                for text in batch.column(0):
                    words = tokens(text.as_py())
                    waiting.append(np.fromiter(map(symbols.__getitem__, words), dtype=np.uint8, count=len(words)))
                    size, read = size + len(words), read + len(words)
                    if size >= GROUP * STRETCH:
                        joined = np.concatenate(waiting)
                        whole = size - size % (GROUP * STRETCH)
                        for group in joined[:whole].reshape(-1, GROUP, STRETCH):
                            steps.read(group, RATE)
                        waiting, size = [joined[whole:]], size - whole
            if size:
                rest = np.concatenate([*waiting, np.zeros(-size % STRETCH, np.uint8)]).reshape(-1, STRETCH)
                steps.read(rest, RATE * math.sqrt(len(rest) / GROUP))  # few texts say less, so they move the weights less
            if read:
                yield summed([(np.concatenate([w.ravel() for w in own.weights]).astype(np.float64) * read, read)])

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = [(np.frombuffer(w.as_py()), n.as_py()) for batch in batches for w, n in zip(*batch.columns)]
            if rows:
                yield summed(rows)

        share = docs.filter(F.pmod(F.xxhash64(id_col), F.lit(ROUNDS)) == number).select(text_col)
        schema = "weights binary, read bigint"
        rows = share.mapInArrow(learn, schema).repartition(16).mapInArrow(add, schema).collect()
        if rows:
            mean, at = sum(np.frombuffer(r["weights"]) for r in rows) / sum(r["read"] for r in rows), 0
            for w in network.weights:
                w[...] = mean[at:at + w.size].reshape(w.shape)
                at += w.size


def summed(rows: list[tuple[np.ndarray, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"weights": [sum(w for w, _ in rows).tobytes()], "read": [sum(n for _, n in rows)]})


def language_model_scores(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          sample_stretches: int = 1024, units: int = 16) -> DataFrame:
    """Scores of ``docs`` under a model of the ``training`` texts.

    Returns ``id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one word frequencies) and ``score``
    (the model), both log10 probabilities of the whole text, its end included.
    NULL and empty texts are one end.  An empty training table leaves every
    token unknown.  Words are told apart by 64-bit hashes.  The network starts
    from at most ``sample_stretches`` stretches of 256 tokens and then learns
    from all training texts.
    """
    counts = saved(token_counts(training, text_col))
    total, known = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    head = counts.filter(F.col("n") > total / HEAD).orderBy("key").toArrow().to_pandas()
    end = key_of(END)
    frequent = head[head["key"] != end].sort_values(["n", "key"], ascending=[False, True])[:TOP_WORDS]
    top = {key: i + 1 for i, key in enumerate(frequent["key"].tolist())}
    in_symbol, words_in_symbol = np.zeros(SYMBOLS), np.zeros(SYMBOLS)
    for number, n, words in counts.groupBy("form").agg(F.sum("n"), F.count("*")).collect():
        in_symbol[1 + TOP_WORDS + number], words_in_symbol[1 + TOP_WORDS + number] = n, words
    own = head[head["key"].isin([end, *top])]
    for key, number, n in zip(*(own[c].tolist() for c in ("key", "form", "n"))):
        for symbol, sign in ((1 + TOP_WORDS + number, -1), (top.get(key, 0), 1)):
            in_symbol[symbol] += sign * n
            words_in_symbol[symbol] += sign
    network = FactoredNetwork.fresh(in_symbol, units, seed=42)
    sample = symbol_stretches(training, text_col, Symbols(top), sample_stretches, [F.xxhash64(id_col), id_col])
    if len(sample):
        network.learn(sample)
        learn_from_all(network, training, id_col, text_col, top)
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast((network, top, head["key"].to_numpy(np.int64), head["n"].to_numpy(np.int64),
                                         np.log10(in_symbol + words_in_symbol + 1)))
    state: dict = {}

    def run(batch):
        network, top, head_keys, head_counts, symbol_weight = sent.value
        vocabulary = state.setdefault("vocabulary", Vocabulary(top, head_keys, head_counts))
        rows = vocabulary.read(batch.column(1))
        n_known, logs, rare, rare_n, ends = [], [], [], [], [0]
        for own in rows:
            seen, often = np.unique(own, return_counts=True)
            count = vocabulary.counts[seen]
            known = count > 0
            n_known.append(int(often[known].sum()))
            logs.append(float(often[known] @ np.log10(count[known] + 1.0)))
            rare.append(vocabulary.keys[seen[~known]])
            rare_n.append(often[~known])
            ends.append(ends[-1] + len(rare[-1]))
        sequences = [vocabulary.symbols[own] for own in rows]
        digests = [key_of(utf8(text.as_py())) if text.is_valid else 0 for text in batch.column(1)]
        model = network.score(sequences) / math.log(10) - np.array([symbol_weight[s].sum() for s in sequences])
        offsets = pa.array(ends, pa.int32())
        yield {"id": batch.column(0), "digest": digests, "n_tokens": [len(own) for own in rows], "n_known": n_known, "logs": logs, "model": model,
               "rare": pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(rare or [np.zeros(0, np.int64)]))),
               "rare_n": pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(rare_n or [np.zeros(0, np.int64)])))}

    id_type = docs.schema[id_col].dataType.simpleString()
    read = map_rows(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), run,
                    f"id {id_type}, digest bigint, n_tokens bigint, n_known bigint, logs double, model double, "
                    "rare array<bigint>, rare_n array<bigint>")
    # One row without a word carries the document's own figures; rows that repeat a document are counted by it.
    own = F.struct("n_tokens", "n_known", "logs", "model")
    pieces = F.concat(F.array(F.struct(F.lit(None).cast("bigint").alias("key"), F.lit(1).cast("bigint").alias("often"), own.alias("own"))),
                      F.zip_with("rare", "rare_n", lambda k, n: F.struct(
                          k.alias("key"), n.alias("often"), F.lit(None).cast("struct<n_tokens:bigint,n_known:bigint,logs:double,model:double>").alias("own"))))
    joined = (read.select("id", "digest", F.explode(pieces).alias("p")).select("id", "digest", "p.*")
              .join(counts.filter(F.col("n") <= total / HEAD).select("key", "n"), "key", "left"))
    whole = joined.groupBy("id", "digest").agg(
        F.max("own").alias("own"), F.count("own").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("own").isNull() & F.col("n").isNotNull(), F.col("often"))), F.lit(0)).alias("known"),
        F.coalesce(F.sum(F.when(F.col("own").isNull(), F.col("often") * F.log10(F.coalesce("n", F.lit(0)) + 1))), F.lit(0.0)).alias("logs"))
    counted = F.col("own.logs") + F.col("logs") / F.col("rows")
    return whole.select(
        "id", F.explode(F.array_repeat(F.struct(
            F.col("own.n_tokens").alias("n_tokens"), (F.col("own.n_known") + F.col("known") / F.col("rows")).cast("bigint").alias("n_known"),
            F.lit(total).cast("bigint").alias("train_tokens"),
            (counted - F.col("own.n_tokens") * math.log10(total + known + 1)).alias("base_score"),
            (counted + F.col("own.model")).alias("score")), F.col("rows").cast("int"))).alias("r")).select("id", "r.*")


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a model of six sevenths of them."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return language_model_scores(docs, docs.filter(~held_out)).withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
