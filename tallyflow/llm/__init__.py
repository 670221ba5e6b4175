"""Preparing text and vectors for language-model training, as Spark jobs.

Each module holds one operator with a general interface and one report
function of ``(spark, base_dir)`` that applies it to a whole table:

* ``sharding``      byte-bounded shards by extendible hashing
* ``page_text``     main text of web pages, site templates removed
* ``toxicity``      class-conditional Kneser-Ney character models
* ``packing``       order-preserving packing of tokens into sequences
* ``vector_search`` nearest vectors through an inverted multi-index
* ``quality``       quality scores shrunk towards site and global rates
* ``exact_dedup``   exact copies, frequent digests handled map-side
* ``bpe``           byte-pair encoding and decoding
* ``near_dedup``    near copies by chosen-path similarity joins
* ``repeats``       passages that repeat anywhere in the corpus
* ``conversation_repair`` cheapest edits that make a conversation's roles alternate
* ``overlap_join``  groups of documents that share most word n-grams
* ``filter_audit``  what each of several filters removes, in every order

Python tasks import this package, so it must be importable on the executors
(installed there, or shipped with ``--py-files``).
"""
