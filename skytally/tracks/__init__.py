"""Time-ordered aircraft tracks and the flights and events derived from them."""
