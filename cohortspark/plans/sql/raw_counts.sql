SELECT s.sample_id AS sample, s.subject_id, s.sample_type, s.time_from_treatment_start,
       cc.b_cell, cc.cd8_t_cell, cc.cd4_t_cell, cc.nk_cell, cc.monocyte
FROM samples s JOIN cell_counts cc ON s.sample_id = cc.sample_id
