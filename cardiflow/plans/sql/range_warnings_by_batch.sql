SELECT batch_id, count(DISTINCT request_id) AS n_requests,
    count(DISTINCT request_id) FILTER (value < low OR value > high) AS n_violating,
    coalesce(list_transform(
        list_sort(list(DISTINCT struct_pack(place, feature)) FILTER (value < low OR value > high)),
        lambda v: v.feature), []) AS violations
FROM {request_values}
GROUP BY batch_id
