"""Plant performance reports on the Gold models: OEE, downtime, scrap, output and changeovers."""
