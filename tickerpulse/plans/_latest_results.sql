-- The counting scorer result per text and model (latest; a failure wins a tie) with its label.
SELECT id, text_column, model, scores IS NOT NULL AS ok,
       CASE WHEN scores IS NULL THEN NULL
            WHEN scores.negative > scores.neutral AND scores.negative > scores.positive THEN 'negative'
            WHEN scores.positive > scores.negative AND scores.positive > scores.neutral THEN 'positive'
            ELSE 'neutral' END AS label,
       error
FROM score_results
QUALIFY row_number() OVER (PARTITION BY id, text_column, model
                           ORDER BY scored_at DESC, (scores IS NULL) DESC) = 1
