"""End-to-end plans: outbound transfers, inbound imports and launch handling."""
