"""DataFrame -> DataFrame operators of the indexing, search and report jobs.

* ``conform``: raw rows to the 34 typed index columns, dates, bad-row quarantine, unions, labels.
* ``atbats``: pitch order, the per-batch fold into at-bats, fingerprints, keep-newest, seasons.
* ``search``: request encoding and validation, single and batch search, names, links, display rows.
* ``joins``: size-checked broadcasts and joins that salt hot keys.
* ``increments``: marks, delivery filters, upsert merges, change reports, index comparison.
* ``reports``: counts, frequencies, top sequences, estimates, audits and index validation.
"""
