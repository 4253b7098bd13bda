"""Extractors fitted on Spark: a token lexicon and a token classifier."""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscore.functions import cleaners as C
from spanscore.functions.common import empty_strings
from spanscore.functions.entities import distinct_lower_words, entity_set, span_texts, to_json_list
from spanscore.operators import evaluation as ev
from spanscore.operators import lexicon as lx
from spanscore.operators import phrases as ph
from spanscore.operators import runs as rn
from spanscore.operators import tagger as tg
from spanscore.plans.common import test_records
from spanscore.plans.records import chat_to_examples
from spanscore.session import shared_dir
from spanscore.sources.tables import Workspace, read_table


def extractor_fit_lexicon(spark: SparkSession, root: str, threshold=Decimal("0.5"),
                          ws: Workspace | None = None) -> DataFrame:
    """Fit the token lexicon on the train split and save it as a table."""
    ws = ws or Workspace(spark)
    return ws.overwrite(lx.fit_lexicon(read_table(spark, root, "annotated_records"), threshold), "lexicon")


def extractor_apply_lexicon(spark: SparkSession, root: str, threshold=Decimal("0.5"),
                            ws: Workspace | None = None) -> DataFrame:
    """Answer every test record with the JSON list of its lexicon words."""
    lexicon = extractor_fit_lexicon(spark, root, threshold, ws)
    return lx.apply_lexicon(test_records(spark, root), lexicon)


def phrase_lexicon_extract(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    """Find names of one or more words in the test sentences, with a lexicon of whole names.

    The lexicon holds the names of the train split that are mostly labelled
    where they occur; it is saved as a table.  Each test record answers with
    its names in text order, the longest where several start; a NULL sentence
    has none.
    """
    ws = ws or Workspace(spark)
    lexicon = ws.overwrite(ph.fit_phrases(read_table(spark, root, "annotated_records")), "phrase_lexicon")
    test = test_records(spark, root)
    names = F.transform("found", lambda f: f["phrase"])
    return (test.select("record_id").join(ph.longest_phrases(test, lexicon), "record_id", "left")
            .select("record_id", F.coalesce(names, empty_strings()).alias("entities")))


def paragraph_entity_mentions(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    """Mark the known names in all paragraphs, as a draft for annotators."""
    ws = ws or Workspace(spark)
    records = read_table(spark, root, "annotated_records")
    lexicon = ws.overwrite(ph.fit_phrases(records), "phrase_lexicon")
    return ph.mentions(records.where(F.col("paragraph").isNotNull()), lexicon, "paragraph")


def phrase_tagger_extract(spark: SparkSession, root: str, experiment: str = "phrase-tagger",
                          ws: Workspace | None = None) -> DataFrame:
    """Fit the sequence tagger on the train split and extract the names of every test sentence.

    The fitted tagger and the extracted names are saved as tables; precision
    and recall on the test split are logged as a run.
    """
    ws = ws or Workspace(spark)
    records, test = read_table(spark, root, "annotated_records"), test_records(spark, root)
    model = ws.overwrite(tg.fit_tagger(records), "phrase_tagger")
    found = ws.overwrite(tg.tag(test, model), "phrase_tagger_entities")
    sets = ev.gold_sets(test).join(found, "record_id").select("gold_set", entity_set("entities").alias("pred_set"))
    params = F.create_map(F.lit("model"), F.lit("phrase-tagger"))
    rn.log_runs(ws, ev.macro_scores(ev.row_scores(sets)).select(
        F.lit(experiment).alias("experiment"), F.lit("phrase-tagger").alias("run_name"), params.alias("params"), "precision", "recall"))
    return found


def entity_combinations(spark: SparkSession, root: str, threshold=Decimal("0.5")) -> DataFrame:
    """Entities that the fitted lexicon finds together in the records' paragraphs."""
    records = read_table(spark, root, "annotated_records")
    paragraphs = records.select("record_id", F.col("paragraph").alias("sentence")).where(F.col("sentence").isNotNull())
    return lx.combinations(paragraphs, lx.fit_lexicon(records, threshold))


def chat_extractor_fit_eval(spark: SparkSession, root: str, threshold=Decimal("0.5"),
                            experiment: str = "chat-extractor", ws: Workspace | None = None) -> DataFrame:
    """Fit the lexicon on the chat examples of split train; score it on two sets and log the runs.

    The sets are the chat examples of split eval and the annotated test
    records.  Lexicon and raw responses are saved before cleaning.
    """
    ws = ws or Workspace(spark)
    examples = chat_to_examples(spark, root).select(
        F.col("example_id").alias("record_id"), "split", "sentence",
        F.transform("entities", lambda e: F.struct(e.alias("text"))).alias("spans"))
    lexicon = ws.overwrite(lx.fit_lexicon(examples, threshold), "chat_lexicon")
    scores = []
    for name, rows in (("chat_eval", examples.where(F.col("split") == "eval")), ("annotated_test", test_records(spark, root))):
        answers = ws.overwrite(lx.apply_lexicon(rows, lexicon), f"{name}_responses")
        sets = ev.gold_sets(rows).join(answers, "record_id").select(
            "gold_set", entity_set(C.literal_list("response")).alias("pred_set"))
        scores.append(ev.macro_scores(ev.row_scores(sets)).withColumn("eval_set", F.lit(name)))
    summary = ws.overwrite(scores[0].unionByName(scores[1]).select(
        "eval_set", F.lit(lexicon.count()).cast("bigint").alias("lexicon_size"), "n_rows", "precision", "recall"),
        "chat_extractor_scores")
    params = F.create_map(F.lit("model"), F.lit("token-lexicon"), F.lit("cleaner"), F.lit("literal_list"),
                          F.lit("lexicon_threshold"), F.lit(str(threshold)))
    rn.log_runs(ws, summary.select(F.lit(experiment).alias("experiment"), F.col("eval_set").alias("run_name"),
                                   params.alias("params"), "precision", "recall"))
    return summary


def lexicon_threshold_sweep(spark: SparkSession, root: str, thresholds=lx.THRESHOLDS) -> DataFrame:
    """Fit and score the lexicon at several thresholds in one pass.

    Word statistics are computed once and checkpointed.  Each test record is joined once to
    the statistics of its words; the lexicons of all thresholds are then
    filters over that one array, so the sweep costs one join and one
    aggregate instead of one pipeline per threshold.
    """
    records = read_table(spark, root, "annotated_records")
    # One row per distinct word: materialised once so that the lexicon sizes
    # and the per-record hits do not each recount the train sentences.
    shared_dir(spark)
    stats = lx.word_stats(records).checkpoint(eager=True)
    test = test_records(spark, root)
    # A word never seen as gold is in no lexicon; dropping such words first
    # keeps very common words (the hot keys of a word join) out of the join.
    hits = lx.lexicon_hits(test, stats.where(F.col("n_gold") > 0), "n_examples", "n_gold")
    per_record = (test.select("record_id", entity_set(span_texts("spans")).alias("gold_set"))
                  .join(hits, "record_id", "left"))
    sweep = F.array(*[F.lit(t).cast("decimal(10,4)") for t in thresholds])
    per_t = per_record.select("gold_set", "hits", F.explode(sweep).alias("threshold"))

    def kept(h):
        return (h["n_gold"] > 0) & (h["n_gold"].cast("decimal(20,0)") >=
                                    F.col("threshold") * h["n_examples"].cast("decimal(20,0)"))
    words = F.transform(F.filter(F.coalesce("hits", F.array()), kept), lambda h: h["token"])
    response = to_json_list(F.coalesce(words, empty_strings()))
    scored = ev.row_scores(per_t.select("threshold", "gold_set",
                                        entity_set(C.literal_list(response)).alias("pred_set")))
    quality = ev.macro_scores(scored, "threshold")
    sizes = (stats.select(F.explode(sweep).alias("threshold"), "n_gold", "n_examples")
             .where((F.col("n_gold") > 0) &
                    (F.col("n_gold").cast("decimal(20,0)") >= F.col("threshold") * F.col("n_examples").cast("decimal(20,0)")))
             .groupBy("threshold").agg(F.count(F.lit(1)).alias("lexicon_size")))
    thresholds_df = spark.createDataFrame([(Decimal(str(t)),) for t in thresholds], "threshold decimal(10,4)")
    return (thresholds_df.join(sizes, "threshold", "left").join(quality, "threshold", "left")
            .select(F.col("threshold").cast("double").alias("threshold"),
                    F.coalesce("lexicon_size", F.lit(0)).cast("bigint").alias("lexicon_size"),
                    F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    "precision", "recall"))


def _token_features(token) -> F.Column:
    """Hashed-feature strings of a lower-cased word: the word, prefixes, suffixes, length."""
    t = F.col(token) if isinstance(token, str) else token
    feats = [F.concat(F.lit("w="), t), F.concat(F.lit("len="), F.least(F.length(t), F.lit(15)).cast("string"))]
    for n in (2, 3, 4, 5):
        feats.append(F.concat(F.lit(f"s{n}="), F.substring(t, -n, n)))
    for n in (2, 3, 4):
        feats.append(F.concat(F.lit(f"p{n}="), F.substring(t, 1, n)))
    return F.array(*feats)


def word_chances(records: DataFrame, words: DataFrame, max_iter: int = 300, reg_param: float = 1e-4) -> DataFrame:
    """``token, chance``: how likely each row of ``words`` is an entity, judged by its ending.

    A logistic regression learns from every distinct word of every train
    record, labelled by whether it is gold there.  Features are the word's
    endings of exactly two, three and four letters.  Words with the same last
    four letters look the same to it and are counted together first, so it
    trains on at most 26 + 26^2 + 26^3 + 26^4 rows per label, however many
    records there are.  If no train word has two letters, every chance is 0.
    """
    def endings(word):
        return F.transform(F.filter(F.array(F.lit(2), F.lit(3), F.lit(4)), lambda n: n <= F.length(word)),
                           lambda n: F.right(word, n))

    def case(label, count):
        return F.struct(F.lit(label).alias("label"), count.cast("double").alias("weight"))

    shared_dir(records.sparkSession)
    counted = (lx.word_stats(records).groupBy(F.right("token", F.lit(4)).alias("ending"))
               .agg(F.sum("n_gold").alias("n_gold"), F.sum("n_examples").alias("n_examples")))
    cases = (counted.select(endings(F.col("ending")).alias("endings"), F.explode(F.array(
        case(1.0, F.col("n_gold")), case(0.0, F.col("n_examples") - F.col("n_gold")))).alias("c"))
        .select("endings", "c.*").where(F.col("weight") > 0).checkpoint(eager=True))
    if cases.where(F.size("endings") > 0).isEmpty():
        return words.select("token", F.lit(0.0).alias("chance"))
    features = CountVectorizer(inputCol="endings", outputCol="features", binary=True,
                               vocabSize=26 ** 2 + 26 ** 3 + 26 ** 4).fit(cases)
    model = LogisticRegression(maxIter=max_iter, tol=1e-9, regParam=reg_param, standardization=False,
                               weightCol="weight").fit(features.transform(cases))
    judged = model.transform(features.transform(words.select("token", endings(F.col("token")).alias("endings"))))
    return judged.select("token", F.get(vector_to_array("probability"), F.lit(1)).alias("chance"))


def logistic_vs_lexicon_threshold(spark: SparkSession, root: str, thresholds=lx.THRESHOLDS) -> DataFrame:
    """Score the ending classifier and the lexicon on the test split at the same thresholds.

    The classifier is fitted once and its likely words join the test records
    once; words below the lowest threshold, the very common ones among them,
    never reach that join.
    """
    test = test_records(spark, root)
    words = test.select(F.explode(distinct_lower_words("sentence")).alias("token")).distinct()
    likely = (word_chances(read_table(spark, root, "annotated_records"), words)
              .where(F.col("chance") >= float(min(thresholds))))
    rows = (ev.gold_sets(test).join(lx.lexicon_hits(test, likely, "chance"), "record_id", "left")
            .select("gold_set", "hits", F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold")))
    found = F.transform(F.filter("hits", lambda h: h["chance"] >= F.col("threshold")), lambda h: h["token"])
    logistic = ev.macro_scores(ev.row_scores(rows.select("threshold", "gold_set", entity_set(found).alias("pred_set"))),
                               "threshold")
    return (lexicon_threshold_sweep(spark, root, thresholds)
            .select("threshold", "n_rows", F.col("precision").alias("lexicon_precision"), F.col("recall").alias("lexicon_recall"))
            .join(logistic.drop("n_rows"), "threshold", "left")
            .select("threshold", "n_rows", F.col("precision").alias("logistic_precision"),
                    F.col("recall").alias("logistic_recall"), "lexicon_precision", "lexicon_recall"))


def extractor_fit_logistic_scores(spark: SparkSession, root: str, threshold=Decimal("0.5")) -> DataFrame:
    """Precision and recall of the ending classifier and of the lexicon, one row each."""
    def model(name):
        return F.struct(F.lit(name).alias("model"), "n_rows", F.col(f"{name}_precision").alias("precision"),
                        F.col(f"{name}_recall").alias("recall"))

    both = logistic_vs_lexicon_threshold(spark, root, (threshold,))
    return both.select(F.explode(F.array(model("logistic"), model("lexicon"))).alias("m")).select("m.*")


def extractor_fit_logistic(spark: SparkSession, root: str, num_features: int = 1 << 18,
                           max_iter: int = 20, reg_param: float = 1e-4) -> DataFrame:
    """Fit a logistic-regression word classifier on the train split and extract test entities.

    Each distinct word of a sentence is one example, described by hashed
    word, prefix, suffix and length features and labelled by whether it is
    a gold entity of its record.  Features depend on the word alone, so equal
    examples are counted first and weighted by their number: training reads
    the vocabulary, not the sentences.  Each distinct test word is classified
    once; test records answer with the JSON list of their entity words, in
    order of first occurrence, and get their row scores.
    """
    records = read_table(spark, root, "annotated_records")
    hasher = HashingTF(inputCol="features_raw", outputCol="features", numFeatures=num_features, binary=True)

    def case(label, count):
        return F.struct(F.lit(label).alias("label"), count.cast("double").alias("weight"))

    counted = F.array(case(1.0, F.col("n_gold")), case(0.0, F.col("n_examples") - F.col("n_gold")))
    cases = (lx.word_stats(records).select(_token_features("token").alias("features_raw"), F.explode(counted).alias("c"))
             .select("features_raw", "c.label", "c.weight").where(F.col("weight") > 0))
    model = LogisticRegression(maxIter=max_iter, regParam=reg_param, weightCol="weight").fit(hasher.transform(cases))
    test = test_records(spark, root)
    words = (test.select(F.explode(distinct_lower_words("sentence")).alias("token")).distinct()
             .withColumn("features_raw", _token_features("token")))
    entities = model.transform(hasher.transform(words)).where(F.col("prediction") == 1.0).select("token")
    rows = ev.gold_sets(test).join(lx.apply_lexicon(test, entities), "record_id")
    scored = ev.row_scores(rows.withColumn("pred_set", entity_set(C.literal_list("response"))))
    return scored.select("record_id", "response", "precision", "recall")


def vendor_batch_gain(spark: SparkSession, root: str, threshold=Decimal("0.5")) -> DataFrame:
    """Precision and recall of the lexicon with each bought batch of examples added to the train split alone.

    A batch changes the lexicon only in its own words, and the scores only of
    test records that hold one of the changed words, so just these are worked
    out anew instead of one lexicon and one evaluation for each batch.
    """
    shared_dir(spark)
    chats = read_table(spark, root, "chat_examples")
    batches = chats.select("example_id", "vendor_batch").distinct()
    examples = chat_to_examples(spark, root).where(F.col("split") == "train").join(batches, "example_id").select(
        "vendor_batch", "split", "sentence", F.transform("entities", lambda e: F.struct(e.alias("text"))).alias("spans"))
    base = lx.word_stats(read_table(spark, root, "annotated_records")).checkpoint(eager=True)
    added = lx.word_stats(examples, by=("vendor_batch",)).join(
        base.select("token", F.col("n_examples").alias("old_examples"), F.col("n_gold").alias("old_gold")), "token", "left").fillna(0)
    was = lx.keeps(threshold, "old_gold", "old_examples")
    now = lx.keeps(threshold, "all_gold", "all_examples")
    changed = (added.withColumns({"all_gold": F.col("n_gold") + F.col("old_gold"), "all_examples": F.col("n_examples") + F.col("old_examples")})
               .where(was != now).select("vendor_batch", "token", now.alias("joins")))

    test = test_records(spark, root)
    words = F.coalesce(F.transform("hits", lambda h: h["token"]), empty_strings())
    before = ev.row_scores(ev.gold_sets(test).join(lx.lexicon_hits(test, base.where(lx.keeps(threshold))), "record_id", "left")
                           .select("record_id", "gold_set", words.alias("pred_set"))).checkpoint(eager=True)
    touched = (test.select("record_id", F.explode(distinct_lower_words("sentence")).alias("token")).join(changed, "token")
               .groupBy("vendor_batch", "record_id")
               .agg(F.collect_list(F.when(F.col("joins"), F.col("token"))).alias("more"),
                    F.collect_list(F.when(~F.col("joins"), F.col("token"))).alias("less")))
    after = ev.row_scores(touched.join(before.select("record_id", "gold_set", "pred_set", F.col("precision").alias("old_precision"),
                                                     F.col("recall").alias("old_recall")), "record_id")
                          .withColumn("pred_set", F.concat(F.array_except("pred_set", "less"), "more")))
    change = after.groupBy("vendor_batch").agg(*[F.sum(F.col(m) - F.col(f"old_{m}")).alias(m) for m in ("precision", "recall")])
    total = before.agg(F.count(F.lit(1)).alias("n"), F.avg("precision").alias("base_precision"), F.avg("recall").alias("base_recall"))
    n, base_precision, base_recall = total.first()
    counts = examples.groupBy("vendor_batch").agg(F.count(F.lit(1)).alias("n_examples"))
    rows = batches.select("vendor_batch").distinct().join(counts, "vendor_batch", "left").join(change, "vendor_batch", "left")

    def score(name, start):
        return (F.lit(start) + F.coalesce(name, F.lit(0.0)) / F.lit(n)).alias(name)

    return rows.select("vendor_batch", F.coalesce("n_examples", F.lit(0)).cast("bigint").alias("n_examples"),
                       score("precision", base_precision), score("recall", base_recall),
                       F.lit(base_precision).alias("base_precision"), F.lit(base_recall).alias("base_recall"))
