WITH keyword_lists AS {{label_keywords}}
SELECT * FROM {{frozen_keyword_features}}
