SELECT DISTINCT row_id, subject_id, hadm_id, icustay_id, item_id, chart_time, store_time, cg_id,
       value, value_num, value_uom,
       coalesce(warning = 1, false) AS is_warning, coalesce(error = 1, false) AS is_error,
       result_status, stopped
FROM chart_events
WHERE row_id IS NOT NULL AND subject_id IS NOT NULL AND hadm_id IS NOT NULL
  AND item_id IS NOT NULL AND chart_time IS NOT NULL
