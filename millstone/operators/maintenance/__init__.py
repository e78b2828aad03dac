"""Bulk record maintenance.

Single-record form posts are applied as batches.  A batch carries a unique,
positive ``seq`` giving arrival order.  Each operator returns a
:class:`Change`: the new table(s), one outcome row per request
(``seq, id, status, errors`` with status applied, invalid, not_found,
conflict or blocked) and the rows it created or changed.

Scale notes: new ids are ``high_water + seq`` (unique, above every existing
id, rising with seq) so no global sort or single-task window is needed; the
"latest valid change" per target is a ``max_by`` aggregate partitioned by
target id; reference checks are joins, not lookups per row.
"""
