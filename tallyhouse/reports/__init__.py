"""Price, liquidity, user and payout reports for designing and explaining a distribution."""
