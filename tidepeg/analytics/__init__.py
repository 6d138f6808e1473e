"""Read-only analyses of rates, transfers, wallets and markets."""
