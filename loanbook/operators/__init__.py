"""DataFrame -> DataFrame operators of the credit-risk workflow."""
