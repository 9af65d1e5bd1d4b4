"""Sentiment flagging of review text using a rule, a keyword list or a custom script."""
