SELECT * FROM {flagged_reviews}
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC) = 1
