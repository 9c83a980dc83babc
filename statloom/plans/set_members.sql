-- One row per list entry of every labelled set.
SELECT set_id, label, CAST(unnest(range(0, len(members))) AS INTEGER) AS pos, unnest(members) AS element FROM member_sets
