"""Statistical models with distributed training and batch scoring."""
