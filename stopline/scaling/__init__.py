"""DataFrame utilities shared by the operators to keep tasks small when keys are skewed."""
