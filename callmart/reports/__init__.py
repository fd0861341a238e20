"""Reports on revenue, bills, customers, traffic and attrition."""
