-- uses: feature_view
FROM feature_view
