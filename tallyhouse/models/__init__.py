"""Statistical models of users and pools. They inform the design of a distribution and never affect payouts."""
