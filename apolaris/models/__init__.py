"""Models trained on earlier years and evaluated on a later holdout year."""
