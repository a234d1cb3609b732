"""Traffic metrics per region: transitions, rates, visits and density."""
