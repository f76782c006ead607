"""quarry: Spark jobs for applied data-science work.

The package turns raw tables (household income, a business directory and its
reviews, labelled questions and model scores, pretrained word vectors, stored
web pages of homes for sale, tissue image tiles, game episode logs and model
training histories) into clean tables, features, fitted models and
evaluation reports.  Every job is a Spark DataFrame plan, so the same code runs
on a laptop and on a large cluster.

Layout:
    sources    readers and writers with declared schemas
    functions  column expressions (hashing, tokenizing, HTML fields, UTM, grid moves)
    operators  DataFrame-to-DataFrame building blocks
    plans      end-to-end jobs taking (spark, data_dir)
    streaming  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
