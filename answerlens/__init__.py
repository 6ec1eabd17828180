"""answerlens: Spark-native text features for free-text application answers.

The library turns tables of typed answers into machine-learning features:
stop-word counts, edit distance to the question prompt, language and
confidence, unknown words, rule-based writing-issue counts, per-question
vocabularies, word-presence vectors and their principal components.  Every
feature is a lazy DataFrame transformation built from Spark SQL functions;
the incremental jobs in :mod:`answerlens.plans` keep stored feature tables
current by computing only the answers that have no stored value yet.

Package layout:

* :mod:`answerlens.functions` - Column expressions (cleaning, tokenising, hashing).
* :mod:`answerlens.operators` - DataFrame -> DataFrame operators.
* :mod:`answerlens.sources` - table readers and append-only feature stores.
* :mod:`answerlens.plans` - feature jobs and table-level reports over a data folder.
* :mod:`answerlens.streaming` - the same features over a Structured Streaming source.
"""

__version__ = "0.2.0"
