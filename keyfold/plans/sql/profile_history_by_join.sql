-- Join profile, or a deletion, after every record that reaches the joins.
SELECT * FROM join_history
