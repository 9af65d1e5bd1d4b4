SELECT review_id, cid, positive_review, updated_at FROM {newest_reviews}
