"""DataFrame building blocks: cleaning, text features, models, metrics and tree tables."""
