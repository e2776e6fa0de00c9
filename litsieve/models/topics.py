"""Topic modelling with latent Dirichlet allocation (LDA) over the titles and abstracts in the corpus."""

import numpy as np
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    mode,
    pmod,
    transform,
    when,
    xxhash64,
)

from litsieve.functions.text import words
from litsieve.sources import scratch

# Number of hash buckets. Hashing bounds the model size without truncating the vocabulary.
TERMS = 2**18

# Document frequency bounds. Words above this fraction or below this count do not help distinguish topics.
_MAX_WORD_SHARE = 0.2
_MIN_WORD_CITATIONS = 3

_TOP_WORD_COUNT = 10

# Number of training iterations, each a full pass over the corpus.
_PASSES = 12


def discover_topics(corpus: DataFrame, topics: int = 12, seed: int = 1) -> DataFrame:
    """Return each citation's ``share`` of each ``topic``, with the topic's top words in ``leading_words``.

    A citation's shares sum to 1. Citations with no in-vocabulary words get a uniform distribution.
    """
    tokenized = corpus.filter("pmid IS NOT NULL").withColumn(
        "all_words", words(concat_ws(" ", "title", "abstract"))
    )
    documents = StopWordsRemover(
        inputCol="all_words", outputCol="words", caseSensitive=True
    ).transform(tokenized)
    terms = transform("words", _hash_word).alias("terms")
    documents, document_count = scratch.stage_and_count(
        documents.select("pmid", "words", terms)
    )

    max_doc_freq = max(int(_MAX_WORD_SHARE * document_count), 1)
    vectorizer = CountVectorizer(
        vocabSize=TERMS,
        minDF=min(_MIN_WORD_CITATIONS, max_doc_freq),
        maxDF=max_doc_freq,
    )
    vectorizer_model = vectorizer.setParams(inputCol="terms", outputCol="features").fit(
        documents
    )
    vocabulary = vectorizer_model.vocabulary
    if not vocabulary:
        single_topic_exprs = (
            "0 AS topic",
            "1D AS share",
            "CAST(array() AS array<string>) AS leading_words",
        )
        return documents.selectExpr("pmid", *single_topic_exprs).distinct()

    vectors = vectorizer_model.transform(documents)
    model = LDA(
        k=topics, maxIter=_PASSES, subsamplingRate=1.0, learningOffset=1, seed=seed
    ).fit(vectors)
    top_terms = _top_terms(model.topicsMatrix().toArray(), vocabulary)
    top_words = array(*map(lit, _terms_to_words(documents, top_terms)))

    distributions = model.transform(vectors).select(
        "pmid", vector_to_array(col("topicDistribution")).alias("mix")
    )
    shares = distributions.selectExpr(
        "pmid", "array_max(mix) > 0 AS has_words", "posexplode(mix) AS (topic, share)"
    )
    share = coalesce(avg(when(col("has_words"), col("share"))), lit(1 / topics))
    mean_shares = shares.groupBy("pmid", "topic").agg(share.alias("share"))
    return mean_shares.withColumn("leading_words", top_words[col("topic")])


def _hash_word(word: Column) -> Column:
    return pmod(xxhash64(word), lit(TERMS)).cast("string")


def _terms_to_words(documents: DataFrame, terms: list[list[str]]) -> list[list[str]]:
    """Map each hashed term to the most frequent word in its bucket. Intended for a small number of terms."""
    occurrences = documents.select(inline(arrays_zip("terms", "words"))).filter(
        col("terms").isin(sum(terms, []))
    )
    word_by_term = dict(
        occurrences.groupBy("terms").agg(mode("words", deterministic=True)).collect()
    )
    return [[word_by_term[term] for term in topic_terms] for topic_terms in terms]


def _top_terms(counts: np.ndarray, vocabulary: list[str]) -> list[list[str]]:
    """Rank each topic's terms by count times the topic's share of the term's total, to downweight generic terms."""
    salience = counts * counts / counts.sum(axis=1, keepdims=True)
    return [
        [vocabulary[index] for index in np.argsort(-topic)[:_TOP_WORD_COUNT]]
        for topic in salience.T
    ]
