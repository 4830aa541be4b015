"""Machine learning models: random forests for trading signals and text models for headline sentiment."""
