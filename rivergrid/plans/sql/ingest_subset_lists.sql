-- Subset lists with whole-number ids as integers.
SELECT subset, CAST(seg_id_nat AS BIGINT) AS seg_id_nat, pos FROM subset_members
