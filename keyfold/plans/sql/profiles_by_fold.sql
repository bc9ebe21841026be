-- Fold strategy: per slot, the highest-seq non-tombstone record wins.
SELECT * FROM fold_profiles
