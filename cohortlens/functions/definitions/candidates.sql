(
    SELECT DISTINCT
        *,
        coalesce(len(fold_scores) = 5 AND len(list_filter(fold_scores, lambda s: isfinite(s))) = 5, false) AS complete,
        if(complete, list_sum(list_sort(fold_scores)) / 5, NULL) AS mean_score,
        round(mean_score, 9) AS score
    FROM search_candidates
)
