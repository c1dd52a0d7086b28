"""Connected-component analyses: customer identity resolution and lead resale ring detection."""
