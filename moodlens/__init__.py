"""moodlens: sentiment classification of short messages on Apache Spark.

Subpackages:

* ``functions``: column expressions (text cleaning and tokens, label parsing,
  UTC time helpers, vector layout);
* ``sources``: table, CSV and model readers and writers;
* ``operators``: DataFrame-to-DataFrame jobs for corpora, features, splits,
  feed profiles and the audit of logged predictions;
* ``plans``: the MLlib pipeline, cross-validation, the training job, the model
  store, scoring and model reports;
* ``streaming``: Structured Streaming sources, sinks and jobs.

``moodlens.catalog`` runs each job over a folder of the workload's tables, and
``moodlens.cli`` offers the training and scoring jobs on the command line.
"""
