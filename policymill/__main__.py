from policymill.cli import main

main()
