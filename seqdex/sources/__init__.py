"""Scans and sinks.

* ``pitch_files``: raw pitch tables, folders of monthly files, and the tolerant scan for
  folders whose files differ in schema.
* ``landing``: the landing folder, one partition per calendar month.
* ``seasons``: the season-partitioned at-bat index.
"""
