"""Jobs over a folder of delivered tables.

Each public function of the ``*_jobs`` modules takes ``(spark, data_dir)``,
reads the tables it needs from ``data_dir`` (``pitch_events``,
``pitch_redeliveries``, ``players``, ``sequence_searches``, one Parquet
dataset each) and returns a DataFrame.  Jobs that write (landing, quarantine,
upserts) write under a fresh folder inside ``spark.checkpoint.dir`` and
return what they read back.
"""
