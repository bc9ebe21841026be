-- Records of everyone but those whose last stored profile is a deletion.
SELECT * FROM merged_log WHERE person_id NOT IN (
  SELECT person_id FROM (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY batch_id DESC) AS place FROM profile_batches) b
  WHERE place = 1 AND is_delete)
