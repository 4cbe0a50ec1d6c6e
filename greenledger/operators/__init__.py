"""DataFrame-to-DataFrame operators over the billing and carbon exports."""
