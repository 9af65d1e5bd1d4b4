SELECT cid, positive_review FROM {flagged_reviews}
