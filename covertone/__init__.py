"""covertone: who news outlets name in their social-media posts, in what tone,
and whether it predicts engagement, computed as Spark jobs.

Layout:

- ``sources``   reading the post archive, raw export files and stored pages
- ``functions`` column-level helpers (tokenising, name normalising, HTML text)
- ``operators`` DataFrame -> DataFrame steps (entities, sentiment, rankings, ...)
- ``models``    the comment-count regression tree
- ``plans``     end-to-end jobs of ``(spark, data_dir)`` that read tables and
                compose operators; every named query lives here
- ``streaming`` Structured Streaming versions of ingest and the report
"""

__all__ = ["session"]
