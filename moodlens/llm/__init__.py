"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text``):

* ``sharding``: shards of near-equal bytes by histogram sort;
* ``pii``: personal data found by candidate rules and boosted trees;
* ``packing``: token sequences of fixed size packed by linear grouping;
* ``importance``: resampling towards a target corpus;
* ``suffix_dedup``: byte passages that occur more than once;
* ``decontamination``: benchmark passages found by winnowing;
* ``quality_rules``: repetition and size rules;
* ``token_counts``: exact token counts, huge documents included;
* ``toxicity``: a classifier trained by weak supervision;
* ``near_duplicates``: groups of similar documents by MinHash;
* ``search``: ranked word search for many queries at once;
* ``line_dedup``: lines that many documents repeat;
* ``hard_negatives``: close vectors of other labels, for contrastive training.

``reports`` runs each over a folder of tables. Documents keep their identity by
``doc_id``; unless a function says otherwise it neither needs other columns nor
returns them.
"""
